SELECT * FROM month_events
