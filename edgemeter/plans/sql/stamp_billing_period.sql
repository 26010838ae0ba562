SELECT *, 'CDN' AS offer_model,
       '2024-03-01T00:00:00Z' AS start_date, '2024-03-31T23:59:59Z' AS end_date
FROM month_events
