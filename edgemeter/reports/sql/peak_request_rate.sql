WITH windows AS (
    SELECT domain, date_trunc('second', ts) AS window_end,
           count(*) OVER last_minute AS request_count,
           (sum(bytes) OVER last_minute)::BIGINT AS bytes_out
    FROM feed_requests
    WHERE in_month
    WINDOW last_minute AS (PARTITION BY domain ORDER BY date_trunc('second', ts)
                           RANGE BETWEEN INTERVAL 59 SECOND PRECEDING AND CURRENT ROW)
)
SELECT * FROM windows
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY request_count DESC, window_end) = 1
