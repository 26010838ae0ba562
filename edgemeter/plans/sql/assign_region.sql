SELECT record_id, country, region FROM feed_records
