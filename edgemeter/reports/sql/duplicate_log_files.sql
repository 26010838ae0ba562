WITH files AS (
    SELECT
        file_name, min(delivered_at) AS arrived_at,
        list(line ORDER BY line_no) FILTER (line_class <> 'directive') AS content,
        count(*) FILTER (line_class = 'request') AS request_count,
        sum(if(line_class = 'request', bytes, 0))::BIGINT AS bytes_out
    FROM logged_lines GROUP BY file_name
)
SELECT
    file_name,
    first(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name) AS original_file,
    len(content) AS line_count, request_count, bytes_out
FROM files
WHERE len(content) > 0
QUALIFY file_name <> original_file
