SELECT
    domain, row_number() OVER by_bytes AS place, sum(bytes)::BIGINT AS bytes_out,
    (sum(sum(bytes)) OVER by_bytes)::BIGINT AS cumulative_bytes,
    sum(sum(bytes)) OVER by_bytes / nullif(sum(sum(bytes)) OVER (), 0) AS cumulative_share
FROM logged_requests
WHERE in_month
GROUP BY domain
WINDOW by_bytes AS (ORDER BY sum(bytes) DESC, domain)
