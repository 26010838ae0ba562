WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text FROM documents
)
