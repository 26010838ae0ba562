WITH states AS (
    SELECT exported_at, domain,
           list_sort(list(DISTINCT [account_ref, ssl_type, project_id])) AS entries,
           list_sort(list(DISTINCT [project_id])) AS projects
    FROM registry_exports WHERE domain IS NOT NULL GROUP BY ALL
),
earlier AS (
    SELECT next_at AS exported_at, domain, entries, projects
    FROM states JOIN exports USING (exported_at) WHERE next_at IS NOT NULL
),
later AS (
    SELECT states.* FROM states JOIN exports USING (exported_at) WHERE previous_at IS NOT NULL
)
SELECT
    exported_at, domain,
    CASE WHEN earlier.entries IS NULL THEN 'added'
         WHEN later.entries IS NULL THEN 'removed'
         WHEN earlier.projects IS DISTINCT FROM later.projects THEN 'moved'
         ELSE 'edited' END AS change_type,
    coalesce(len(earlier.entries), 0) AS entries_before,
    coalesce(len(later.entries), 0) AS entries_after
FROM earlier FULL JOIN later USING (exported_at, domain)
WHERE earlier.entries IS DISTINCT FROM later.entries
