WITH moves AS (
    SELECT country, arg_min(region, line_no) AS old_region, arg_max(region, line_no) AS new_region
    FROM mappings GROUP BY country
)
SELECT domain, old_region, new_region, count(*) AS request_count, sum(bytes)::BIGINT AS bytes_out,
       count(DISTINCT country) AS countries
FROM logged_requests JOIN moves USING (country)
WHERE in_month AND old_region <> new_region
GROUP BY ALL
