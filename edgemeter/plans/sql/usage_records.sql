SELECT record_id, domain, region, bytes FROM feed_requests WHERE in_month
UNION ALL
SELECT record_id, 'Invalid/Error', 'None', 0 FROM feed_records WHERE in_month AND domain IS NULL
