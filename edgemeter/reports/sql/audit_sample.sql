WITH drawn AS (
    SELECT *, count(*) OVER (PARTITION BY domain) AS requests
    FROM logged_requests
    WHERE in_month
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY sha256(file_name || ':' || line_no))
            <= 20
)
SELECT file_name, line_no, domain, bytes,
       requests / count(*) OVER (PARTITION BY domain) AS weight, line
FROM drawn
