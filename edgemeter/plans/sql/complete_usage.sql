SELECT * FROM month_snapshot
