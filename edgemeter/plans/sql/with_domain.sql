SELECT record_id, uri, domain FROM feed_records
