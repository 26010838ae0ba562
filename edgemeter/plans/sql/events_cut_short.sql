SELECT * FROM billing_ledger EXCEPT ALL SELECT * FROM whole_events
