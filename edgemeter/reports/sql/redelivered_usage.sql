WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY line, file_name) AS occurrence
    FROM logged_requests WHERE in_month
),
marked AS (
    SELECT *, row_number() OVER (PARTITION BY line, occurrence) > 1 AS is_excess FROM numbered
)
SELECT domain, count(*) AS request_count, sum(bytes)::BIGINT AS bytes_out,
       count(*) FILTER (is_excess) AS excess_requests,
       (sum(bytes) FILTER (is_excess))::BIGINT AS excess_bytes
FROM marked
GROUP BY domain
HAVING excess_requests > 0
