SELECT * FROM registrations ANTI JOIN month_usage USING (domain)
