WITH carried AS (
    SELECT line_no, domain, project_id,
           sum(bytes_out)::BIGINT AS bytes_out, sum(request_count)::BIGINT AS request_count
    FROM month_snapshot GROUP BY ALL
)
SELECT domain, count(*) AS registrations, count(DISTINCT project_id) AS projects,
       bytes_out, request_count,
       bytes_out * (count(*) - 1) AS excess_bytes, request_count * (count(*) - 1) AS excess_requests
FROM carried
GROUP BY domain, bytes_out, request_count
HAVING count(*) > 1
