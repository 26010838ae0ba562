SELECT * FROM month_snapshot SEMI JOIN month_usage USING (domain)
