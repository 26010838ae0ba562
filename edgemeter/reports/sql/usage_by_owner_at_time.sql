WITH dated AS (
    SELECT *, (SELECT max(exported_at) FROM exports WHERE exported_at <= ts) AS exported_at
    FROM feed_requests WHERE in_month
),
owners AS (
    SELECT DISTINCT exported_at, domain, project_id
    FROM registry_exports WHERE project_id IS NOT NULL
)
SELECT project_id, domain, region, sum(bytes)::BIGINT AS bytes_out, count(*) AS request_count
FROM dated LEFT JOIN owners USING (exported_at, domain)
GROUP BY ALL
