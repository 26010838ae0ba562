WITH slots AS (
    SELECT domain, time_bucket(INTERVAL 5 MINUTE, ts) AS slot, sum(bytes)::BIGINT AS slot_bytes
    FROM logged_requests WHERE in_month GROUP BY ALL
),
loads AS (
    SELECT domain, list(slot_bytes ORDER BY slot_bytes) AS active,
           list_sort(list_resize(active, 8928, 0)) AS every_slot
    FROM slots GROUP BY domain
)
SELECT domain, every_slot[8482] AS p95_bytes, every_slot[8928] AS peak_bytes,
       len(active) AS active_slots, active[(len(active) * 95 + 99) // 100] AS active_p95_bytes
FROM loads
