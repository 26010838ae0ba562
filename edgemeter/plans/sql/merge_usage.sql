WITH records AS (
    SELECT domain, region, bytes FROM usage_records WHERE in_month
    UNION ALL
    SELECT domain, region, bytes FROM feed_requests WHERE in_month
)
SELECT domain, region, coalesce(sum(bytes), 0)::BIGINT AS bytes_out, count(bytes) AS request_count
FROM (SELECT DISTINCT domain FROM records) CROSS JOIN regions
LEFT JOIN records USING (domain, region)
GROUP BY ALL
