WITH amounts AS (
    SELECT metric, region, if(metric = 'bandwidthOut', bytes, 1) AS amount,
           (SELECT count(*) FROM registrations r WHERE r.domain = logged_requests.domain) AS times
    FROM logged_requests JOIN event_kinds USING (region)
    WHERE in_month
)
SELECT
    metric, region,
    coalesce(sum(amount), 0)::BIGINT AS served,
    coalesce(sum(amount) FILTER (times = 0), 0)::BIGINT AS unregistered,
    coalesce(sum(amount * (times - 1)) FILTER (times > 1), 0)::BIGINT AS billed_again,
    coalesce(sum(amount * times), 0)::BIGINT AS billed
FROM event_kinds LEFT JOIN amounts USING (metric, region)
GROUP BY ALL
