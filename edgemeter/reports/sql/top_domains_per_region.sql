SELECT
    region,
    (row_number() OVER (PARTITION BY region ORDER BY sum(bytes) DESC, domain))::INTEGER AS place,
    domain, sum(bytes)::BIGINT AS bytes_out, count(*) AS request_count,
    sum(bytes) / nullif(sum(sum(bytes)) OVER (PARTITION BY region), 0) AS byte_share
FROM feed_requests
WHERE in_month
GROUP BY region, domain
QUALIFY place <= 10
