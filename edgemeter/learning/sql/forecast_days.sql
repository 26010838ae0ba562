-- Each day to forecast, with its true bytes where they are known, and the domain's earlier mean.
WITH known AS (
    SELECT domain, usage_date, greatest(bytes_out, 0) AS actual FROM daily_totals
),
days AS (
    SELECT domain, DATE '2024-01-18' + unnest(range(14))::INTEGER AS usage_date, avg(actual) AS mean
    FROM known WHERE usage_date <= DATE '2024-01-17' GROUP BY domain
)
SELECT domain, usage_date, actual, mean FROM days LEFT JOIN known USING (domain, usage_date)
