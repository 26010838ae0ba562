SELECT line_no, metric, region, domain, project_id, occurrence, event_id, resource_id
FROM stable_ids JOIN registrations USING (line_no)
