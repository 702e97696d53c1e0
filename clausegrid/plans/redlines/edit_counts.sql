SELECT scope_kind, scope_id,
    count(*) FILTER (status = 'pending') AS pending,
    count(*) FILTER (status = 'accepted') AS accepted,
    count(*) FILTER (status = 'rejected') AS rejected,
    count(*) FILTER (status <> 'pending') AS resolved,
    max(resolved_at) AS last_resolved_at
FROM (
    SELECT 'document' AS scope_kind, document_id AS scope_id, status, resolved_at FROM document_edits
    UNION ALL
    SELECT 'message', chat_message_id, status, resolved_at FROM document_edits WHERE chat_message_id IS NOT NULL
)
GROUP BY ALL
