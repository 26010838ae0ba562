WITH hourly AS (
    SELECT edge, date_trunc('hour', ts) AS hour, count(*) AS requests
    FROM logged_requests GROUP BY ALL
),
edges AS (
    SELECT edge, avg(requests) AS usual FROM hourly GROUP BY edge
),
silent AS (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY edge ORDER BY hour)) AS gap
    FROM edges, range(TIMESTAMP '2024-03-01', TIMESTAMP '2024-04-01', INTERVAL 1 HOUR) hours(hour)
    WHERE NOT EXISTS (
        FROM hourly WHERE hourly.edge IS NOT DISTINCT FROM edges.edge AND hourly.hour = hours.hour
    )
)
SELECT edge, min(hour) AS silent_from, count(*) AS silent_hours,
       usual * count(*) AS expected_requests, expected_requests >= 20 AS is_suspicious
FROM silent
GROUP BY edge, usual, gap
