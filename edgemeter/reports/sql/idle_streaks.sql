WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY usage_date) AS date_no FROM daily_totals
),
idle AS (
    SELECT *, date_no - row_number() OVER (PARTITION BY domain ORDER BY usage_date) AS streak
    FROM numbered WHERE request_count = 0
)
SELECT domain, min(usage_date) AS first_date, max(usage_date) AS last_date, count(*) AS idle_days,
       max(usage_date) = (SELECT max(usage_date) FROM usage_snapshots) AS ongoing
FROM idle
GROUP BY domain, streak
HAVING count(*) >= 7
