WITH counted AS (
    SELECT project_id, ts::DATE AS usage_date, bytes
    FROM feed_requests JOIN registrations USING (domain)
),
daily AS (
    SELECT project_id, usage_date,
           coalesce(sum(bytes), 0)::BIGINT AS bytes_out, count(bytes) AS request_count
    FROM (SELECT DISTINCT project_id FROM registrations)
    CROSS JOIN (SELECT DATE '2024-03-01' + day::INTEGER AS usage_date FROM range(31) days(day))
    LEFT JOIN counted USING (project_id, usage_date)
    GROUP BY ALL
)
SELECT *, (sum(bytes_out) OVER so_far)::BIGINT AS bytes_to_date,
       (sum(request_count) OVER so_far)::BIGINT AS requests_to_date
FROM daily
WINDOW so_far AS (PARTITION BY project_id ORDER BY usage_date)
