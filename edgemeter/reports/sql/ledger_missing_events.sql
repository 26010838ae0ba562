SELECT *, count(*) OVER (PARTITION BY run_at, project_id, domain) AS missing_events
FROM (
    SELECT * FROM (SELECT DISTINCT run_at, project_id, domain FROM whole_events), event_kinds
    EXCEPT
    SELECT run_at, project_id, domain, metric, region FROM whole_events
)
