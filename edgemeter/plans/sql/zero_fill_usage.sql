SELECT * FROM month_snapshot ANTI JOIN month_usage USING (domain)
