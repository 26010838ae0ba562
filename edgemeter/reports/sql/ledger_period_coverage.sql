WITH periods AS (
    SELECT DISTINCT project_id, domain,
           try_strptime(start_date, '%Y-%m-%dT%H:%M:%SZ') AS period_start,
           try_strptime(end_date, '%Y-%m-%dT%H:%M:%SZ') AS period_end
    FROM whole_events
    WHERE strftime(period_start, '%Y-%m-%dT%H:%M:%SZ') = start_date AND year(period_start) > 0
      AND strftime(period_end, '%Y-%m-%dT%H:%M:%SZ') = end_date AND year(period_end) > 0
),
forward AS (
    SELECT *, max(period_end) OVER (
        PARTITION BY project_id, domain ORDER BY period_start, period_end
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
    FROM periods WHERE period_start <= period_end
)
SELECT
    project_id, domain, period_start, period_end,
    CASE WHEN covered IS NULL THEN 'first'
         WHEN period_start <= covered THEN 'overlap'
         WHEN period_start = covered + INTERVAL 1 SECOND THEN 'adjoining'
         ELSE 'gap' END AS finding,
    CASE WHEN covered IS NULL THEN 0
         WHEN period_start <= covered
         THEN date_diff('second', period_start, least(period_end, covered)) + 1
         ELSE date_diff('second', covered, period_start) - 1 END AS seconds
FROM forward
UNION ALL
SELECT *, 'reversed', 0 FROM periods WHERE period_end < period_start
