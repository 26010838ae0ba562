SELECT ssl_type, region, sum(bytes)::BIGINT AS bytes_out, count(*) AS request_count,
       count(DISTINCT domain) AS domains, count(DISTINCT project_id) AS projects
FROM usage_records JOIN registrations USING (domain)
WHERE in_month
GROUP BY CUBE (ssl_type, region)
HAVING count(*) > 0
