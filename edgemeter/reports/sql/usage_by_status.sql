WITH totals AS (
    SELECT domain, method,
           if(status BETWEEN 100 AND 599, left(status::VARCHAR, 1) || 'xx', 'other')
               AS status_class,
           count(*) AS request_count, sum(bytes)::BIGINT AS bytes_out
    FROM feed_requests WHERE in_month GROUP BY ALL
)
SELECT *, request_count / sum(request_count) OVER (PARTITION BY domain) AS request_share FROM totals
