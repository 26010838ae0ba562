SELECT run_at, array_to_string([
    regexp_replace(coalesce(field, ''), '[\t\r\n]', ' ', 'g')
    FOR field IN [metric, event_id, project_id, resource_id, domain, offer_model,
                  start_date, end_date, region, ssl_type, value::VARCHAR]
], chr(9)) AS line
FROM billing_ledger
