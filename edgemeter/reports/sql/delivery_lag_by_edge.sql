WITH lags AS (
    SELECT edge, bytes, date_diff('second', ts, date_trunc('second', delivered_at)) AS lag,
           delivered_at >= TIMESTAMP '2024-04-01 06:00:00' AS is_missed
    FROM logged_requests WHERE in_month
)
SELECT
    edge, count(*) AS request_count,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
    list(lag ORDER BY lag)[(count(*) * 95 + 99) // 100] AS p95_lag,
    max(lag) AS max_lag,
    count(*) FILTER (is_missed) AS missed_requests,
    sum(if(is_missed, bytes, 0))::BIGINT AS missed_bytes
FROM lags
GROUP BY edge
