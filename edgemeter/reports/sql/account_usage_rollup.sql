WITH carried AS (
    SELECT line_no, account_ref, project_id, domain,
           sum(bytes_out) AS bytes_out, sum(request_count) AS request_count
    FROM month_snapshot GROUP BY ALL
)
SELECT
    CASE grouping(account_ref, project_id, domain)
         WHEN 0 THEN 'domain' WHEN 1 THEN 'project' WHEN 3 THEN 'account' ELSE 'total' END AS level,
    account_ref, project_id, domain,
    count(*) AS registrations, count(*) FILTER (request_count = 0) AS idle_registrations,
    sum(bytes_out)::BIGINT AS bytes_out, sum(request_count)::BIGINT AS request_count
FROM carried
GROUP BY ROLLUP (account_ref, project_id, domain)
HAVING count(*) > 0
