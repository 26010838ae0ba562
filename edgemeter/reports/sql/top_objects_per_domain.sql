SELECT
    domain,
    (row_number() OVER (PARTITION BY domain ORDER BY sum(bytes) DESC, path))::INTEGER AS place,
    path, sum(bytes)::BIGINT AS bytes_out, count(*) AS request_count,
    count(DISTINCT client_ip) AS clients
FROM (SELECT *, regexp_extract(uri, '(?s)/.+?.cdnedge.test(/[^?]*)', 1) AS path FROM feed_requests)
WHERE in_month
GROUP BY domain, path
QUALIFY place <= 5
