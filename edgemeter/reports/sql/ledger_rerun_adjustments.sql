WITH issued AS (
    SELECT project_id, domain, ssl_type, start_date, end_date, metric, region, run_at,
           max(value) AS value
    FROM whole_events GROUP BY ALL
)
SELECT rerun.run_at, project_id, start_date, end_date, metric,
       count(*) AS changed_events, sum(rerun.value - earlier.value)::BIGINT AS adjustment
FROM issued rerun
JOIN LATERAL (
    SELECT coalesce(arg_max(value, run_at), 0) AS value FROM issued
    WHERE run_at < rerun.run_at AND project_id = rerun.project_id AND domain = rerun.domain
      AND ssl_type = rerun.ssl_type AND start_date = rerun.start_date AND end_date = rerun.end_date
      AND metric = rerun.metric AND region = rerun.region
) earlier ON rerun.value <> earlier.value
WHERE EXISTS (
    FROM issued
    WHERE run_at < rerun.run_at AND start_date = rerun.start_date AND end_date = rerun.end_date
)
GROUP BY ALL
