WITH runs AS (
    SELECT
        domain, metric, region,
        sum(if(delivered_at < TIMESTAMP '2024-04-01 06:00:00', amount, 0))::BIGINT AS first_value,
        sum(amount)::BIGINT AS final_value
    FROM (
        SELECT *, if(metric = 'bandwidthOut', bytes, 1) AS amount
        FROM usage_records JOIN event_kinds USING (region) WHERE in_month
    )
    GROUP BY ALL
)
SELECT project_id, domain, ssl_type, metric, region, first_value, final_value,
       final_value - first_value AS adjustment
FROM registrations JOIN runs USING (domain)
WHERE first_value <> final_value
