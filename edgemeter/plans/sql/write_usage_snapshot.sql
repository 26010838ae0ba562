WITH day_usage AS (
    SELECT domain, region, sum(bytes)::BIGINT AS bytes_out, count(*) AS request_count
    FROM usage_records
    WHERE ts BETWEEN TIMESTAMP '2024-03-09 12:00:00' AND TIMESTAMP '2024-03-10 12:00:00'
    GROUP BY ALL
)
SELECT domain, account_ref, project_id, ssl_type, region,
       coalesce(bytes_out, 0) AS bytes_out, coalesce(request_count, 0) AS request_count
FROM registrations CROSS JOIN regions LEFT JOIN day_usage USING (domain, region)
