WITH counted AS (
    SELECT file_name, line, bytes, min(delivered_at) AS arrived_at, count(*) AS times
    FROM logged_requests GROUP BY ALL
),
traced AS (
    SELECT *, first(file_name) OVER by_arrival AS earlier_file,
           least(times, max(times) OVER (
               by_arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )) AS repeated
    FROM counted
    WINDOW by_arrival AS (PARTITION BY line ORDER BY arrived_at, file_name)
)
SELECT file_name, earlier_file, sum(repeated)::BIGINT AS repeated_requests,
       sum(repeated * bytes)::BIGINT AS repeated_bytes
FROM traced
WHERE file_name <> earlier_file
GROUP BY ALL
