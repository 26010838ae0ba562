WITH listings AS (
    SELECT DISTINCT exported_at, [domain, account_ref, ssl_type, project_id] AS entry
    FROM registry_exports WHERE domain IS NOT NULL
),
absences AS (
    SELECT exported_at, entry FROM exports CROSS JOIN (SELECT DISTINCT entry FROM listings)
    EXCEPT
    SELECT exported_at, entry FROM listings
),
beginnings AS (
    SELECT exported_at AS valid_from, entry FROM listings
    EXCEPT
    SELECT next_at, entry FROM listings JOIN exports USING (exported_at)
)
SELECT
    entry[1] AS domain, entry[2] AS account_ref, entry[3] AS ssl_type, entry[4] AS project_id,
    valid_from,
    (SELECT min(exported_at) FROM absences
     WHERE absences.entry IS NOT DISTINCT FROM beginnings.entry
       AND exported_at > valid_from) AS valid_to
FROM beginnings
