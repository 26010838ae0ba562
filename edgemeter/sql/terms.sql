-- The terms that the DuckDB statements share. The billing month is March 2024.
WITH
regions AS (
    SELECT unnest(['EMEA', 'APAC', 'North America', 'South America',
                   'Japan', 'India', 'Australia', 'None']) AS region
),
event_kinds AS (
    SELECT unnest(['bandwidthOut', 'requestCount']) AS metric, region FROM regions
),
mappings AS (
    SELECT line_no, f[1] AS country, f[2] AS region
    FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM country_lines)
    WHERE f[2] IN (SELECT region FROM regions)
),
countries AS (
    SELECT country, arg_max(region, line_no) AS region FROM mappings GROUP BY country
),
registry_rows AS (
    SELECT line_no, f[1] AS domain, f[2] AS account_ref, f[3] AS ssl_type, f[4] AS project_id
    FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM registry_lines WHERE line <> '')
),
registrations AS (
    SELECT * FROM registry_rows WHERE project_id IS NOT NULL
),
parsed_lines AS (
    SELECT
        *,
        starts_with(file_name, 'cdnedge') AND ends_with(file_name, '.gz') AS is_log_file,
        CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d?-\d\d?') AND NOT starts_with(f[1], '0000')
              AND regexp_full_match(f[2], '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
             THEN try_strptime(f[1] || ' ' || f[2], '%Y-%m-%d %H:%M:%S') END AS ts,
        nullif(regexp_extract(f[5], '(?s)/(.+?).cdnedge.test/', 1), '') AS domain,
        CASE WHEN regexp_full_match(f[7], ' *[+-]?\d+ *')
             THEN try_cast(trim(f[7]) AS BIGINT) END AS bytes,
        f[12] AS country
    FROM (SELECT *, string_split(line, chr(9)) AS f FROM log_lines)
),
classified_lines AS (
    SELECT
        parsed_lines.*,
        coalesce(region, 'None') AS region,
        ts >= TIMESTAMP '2024-03-01' AND ts < TIMESTAMP '2024-04-01' AS in_month,
        CASE WHEN line = '' THEN 'blank_line'
             WHEN starts_with(line, '#') THEN 'directive'
             WHEN ts IS NULL THEN 'bad_timestamp'
             WHEN len(f) < 12 THEN 'short_row'
             WHEN domain IS NULL THEN 'no_domain'
             WHEN bytes IS NULL THEN 'bad_bytes'
             ELSE 'request' END AS line_class
    FROM parsed_lines LEFT JOIN countries USING (country)
),
logged_lines AS (
    SELECT * FROM classified_lines WHERE is_log_file
),
logged_requests AS (
    SELECT * FROM logged_lines WHERE line_class = 'request'
),
usage_records AS (
    SELECT
        file_name, line_no, delivered_at, ts, in_month,
        if(line_class = 'request', domain, 'Invalid/Error') AS domain,
        if(line_class = 'request', region, 'None') AS region,
        if(line_class = 'request', bytes, 0) AS bytes
    FROM logged_lines
    WHERE line_class IN ('request', 'short_row', 'no_domain')
),
month_usage AS (
    SELECT domain, region, sum(bytes)::BIGINT AS bytes_out, count(*) AS request_count
    FROM usage_records WHERE in_month GROUP BY ALL
),
month_snapshot AS (
    SELECT registrations.*, region,
           coalesce(bytes_out, 0) AS bytes_out, coalesce(request_count, 0) AS request_count
    FROM registrations CROSS JOIN regions LEFT JOIN month_usage USING (domain, region)
),
month_events AS (
    SELECT line_no, domain, account_ref, ssl_type, project_id, metric, region,
           if(metric = 'bandwidthOut', bytes_out, request_count) AS value
    FROM month_snapshot JOIN event_kinds USING (region)
),
stable_ids AS (
    SELECT
        line_no, metric, region,
        dense_rank() OVER (PARTITION BY domain, account_ref, ssl_type, project_id ORDER BY line_no)
            AS occurrence,
        sha256(concat_ws(chr(9), domain, account_ref, ssl_type, project_id, occurrence, metric,
                         region, '2024-03-01T00:00:00Z/2024-03-31T23:59:59Z')) AS h,
        format('{}-{}-8{}-8{}-{}', h[1:8], h[9:12], h[14:16], h[18:20], h[21:32]) AS event_id,
        format('{}-{}-8{}-8{}-{}', h[33:40], h[41:44], h[46:48], h[50:52], h[53:64]) AS resource_id
    FROM registrations CROSS JOIN event_kinds
),
identified_events AS (
    SELECT metric, event_id, project_id, resource_id, domain, 'CDN' AS offer_model,
           '2024-03-01T00:00:00Z' AS start_date, '2024-03-31T23:59:59Z' AS end_date,
           region, ssl_type, value
    FROM month_events JOIN stable_ids USING (line_no, metric, region)
),
feed_records AS (
    SELECT
        access_log.*,
        nullif(regexp_extract(uri, '(?s)/(.+?).cdnedge.test/', 1), '') AS domain,
        coalesce(region, 'None') AS region,
        ts >= TIMESTAMP '2024-03-01' AND ts < TIMESTAMP '2024-04-01' AS in_month,
        received_at BETWEEN ts - INTERVAL 2 HOUR AND ts + INTERVAL 2 HOUR AS is_timely
    FROM access_log LEFT JOIN countries USING (country)
),
feed_requests AS (
    SELECT * FROM feed_records WHERE ts IS NOT NULL AND bytes IS NOT NULL AND domain IS NOT NULL
),
exports AS (
    SELECT exported_at,
           lag(exported_at) OVER (ORDER BY exported_at) AS previous_at,
           lead(exported_at) OVER (ORDER BY exported_at) AS next_at
    FROM (SELECT DISTINCT exported_at FROM registry_exports)
),
current_snapshots AS (
    SELECT
        usage_date, domain, project_id, ssl_type, region,
        coalesce(list_max([e.bytes_out FOR e IN by_region IF e.region = region]), 0) AS bytes_out,
        coalesce(list_max([e.request_count FOR e IN by_region IF e.region = region]), 0)
            AS request_count
    FROM (FROM usage_snapshots QUALIFY run_at = max(run_at) OVER (PARTITION BY usage_date))
    CROSS JOIN regions
),
daily_usage AS (
    SELECT domain, usage_date, region,
           max(bytes_out) AS bytes_out, max(request_count) AS request_count
    FROM current_snapshots GROUP BY ALL
),
daily_totals AS (
    SELECT domain, usage_date,
           sum(bytes_out)::BIGINT AS bytes_out, sum(request_count)::BIGINT AS request_count
    FROM daily_usage GROUP BY ALL
),
whole_events AS (
    SELECT * FROM billing_ledger WHERE COLUMNS(*) IS NOT NULL
)
