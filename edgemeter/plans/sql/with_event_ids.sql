SELECT * FROM identified_events
