SELECT
    metric,
    regexp_replace(coalesce(project_id, ''), '[\t\r\n]', ' ', 'g') AS project_id,
    regexp_replace(domain, '[\t\r\n]', ' ', 'g') AS domain,
    'CDN' AS offer_model,
    usage_date || 'T00:00:00Z' AS start_date,
    usage_date || 'T23:59:59Z' AS end_date,
    region,
    regexp_replace(coalesce(ssl_type, ''), '[\t\r\n]', ' ', 'g') AS ssl_type,
    if(metric = 'bandwidthOut', bytes_out, request_count) AS value
FROM current_snapshots JOIN event_kinds USING (region)
