WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY created_at, document_id) - 1 AS number
    FROM matter_documents
    WHERE status = 'ready'
),
labelled AS (
    SELECT project_id, number, 'doc-' || number AS label, document_id, [label, filename, document_id] AS names
    FROM numbered SEMI JOIN current_versions USING (document_id)
)
SELECT q.request_id, coalesce(['label', 'filename', 'document_id'][list_position(names, text)], 'none') AS matched_by,
    label, document_id
FROM requests q
LEFT JOIN body_strings given ON given.request_id = q.request_id AND field = 'doc_id'
LEFT JOIN labelled ON project_id = target_id AND list_contains(names, text)
WHERE action = 'read_document'
QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY list_position(names, text), number) = 1
