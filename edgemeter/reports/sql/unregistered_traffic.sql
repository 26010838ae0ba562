WITH last_listings AS (
    SELECT domain, exported_at AS last_listed_at, project_id AS last_project_id
    FROM registry_exports
    WHERE project_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY exported_at DESC, project_id) = 1
)
SELECT domain, count(*) AS request_count, sum(bytes)::BIGINT AS bytes_out,
       min(ts) AS first_ts, max(ts) AS last_ts, last_listed_at, last_project_id
FROM logged_requests ANTI JOIN registrations USING (domain) LEFT JOIN last_listings USING (domain)
WHERE in_month
GROUP BY ALL
