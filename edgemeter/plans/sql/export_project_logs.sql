SELECT project_id, line
FROM logged_requests JOIN (SELECT DISTINCT domain, project_id FROM registrations) USING (domain)
WHERE in_month
