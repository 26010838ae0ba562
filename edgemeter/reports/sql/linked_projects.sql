WITH RECURSIVE listed AS (
    SELECT DISTINCT project_id, domain, account_ref
    FROM registry_exports WHERE project_id IS NOT NULL
),
links AS (
    SELECT a.project_id, b.project_id AS other
    FROM listed a JOIN listed b USING (domain) WHERE domain <> ''
    UNION
    SELECT a.project_id, b.project_id
    FROM listed a JOIN listed b USING (account_ref) WHERE account_ref <> ''
),
reached(project_id, other) AS (
    SELECT project_id, project_id FROM listed
    UNION
    SELECT reached.project_id, links.other
    FROM reached JOIN links ON links.project_id = reached.other
)
SELECT project_id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reached
GROUP BY project_id
