WITH periods AS (
    SELECT TIMESTAMP '2024-03-04 12:00:00' + INTERVAL (day) DAY AS opens FROM range(7) days(day)
),
period_usage AS (
    SELECT opens, domain, region, sum(bytes)::BIGINT AS bytes_out, count(*) AS request_count
    FROM usage_records JOIN periods ON ts BETWEEN opens AND opens + INTERVAL 1 DAY
    GROUP BY ALL
)
SELECT
    strftime(opens, '%Y-%m-%dT%H:%M:%SZ') AS start_date,
    strftime(opens + INTERVAL 1 DAY, '%Y-%m-%dT%H:%M:%SZ') AS end_date,
    metric, project_id, domain, region, ssl_type,
    coalesce(if(metric = 'bandwidthOut', bytes_out, request_count), 0) AS value
FROM periods CROSS JOIN registrations CROSS JOIN event_kinds
LEFT JOIN period_usage USING (opens, domain, region)
