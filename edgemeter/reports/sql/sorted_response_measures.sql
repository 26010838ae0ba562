WITH measured AS (
    SELECT ts::DATE AS usage_date, region, unnest(['bytes', 'time_taken']) AS measure,
           unnest([bytes::DOUBLE, time_taken]) AS value
    FROM feed_requests WHERE in_month
)
SELECT usage_date, region, measure, list(value ORDER BY value) AS sorted
FROM measured
WHERE isfinite(value)
GROUP BY ALL
