SELECT project_id, domain, ssl_type, start_date, end_date, metric, region, run_at, event_id, value,
       count(DISTINCT run_at) OVER charge AS runs
FROM whole_events
WINDOW charge AS (PARTITION BY project_id, domain, ssl_type, start_date, end_date, metric, region)
QUALIFY row_number() OVER (charge ORDER BY run_at DESC, value DESC, event_id DESC) = 1
