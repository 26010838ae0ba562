WITH unbilled AS (
    SELECT domain, count(*) AS request_count, sum(bytes)::BIGINT AS bytes_out
    FROM logged_requests ANTI JOIN registrations USING (domain)
    WHERE in_month GROUP BY domain
),
names AS (
    SELECT *, regexp_replace(trim(translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                    'abcdefghijklmnopqrstuvwxyz'), ' /.'),
                             '^www\.', '') AS plain
    FROM (FROM unbilled UNION ALL BY NAME SELECT DISTINCT domain FROM registrations)
)
SELECT logged.domain AS logged_domain, registered.domain AS registered_domain,
       logged.request_count, logged.bytes_out,
       count(*) OVER (PARTITION BY logged.domain) AS candidates
FROM names logged JOIN names registered USING (plain)
WHERE plain <> '' AND logged.request_count IS NOT NULL AND registered.request_count IS NULL
