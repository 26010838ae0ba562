WITH totals AS (
    SELECT domain, region, sum(request_count)::BIGINT AS requests FROM daily_usage GROUP BY ALL
)
SELECT domain, list(requests ORDER BY region) AS counts
FROM totals
GROUP BY domain
HAVING sum(requests) > 0
