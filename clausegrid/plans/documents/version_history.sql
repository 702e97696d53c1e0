SELECT version_id, document_id,
    row_number() OVER (PARTITION BY document_id ORDER BY v.created_at, version_id)::INT AS history_rank,
    version_number,
    version_id IS NOT DISTINCT FROM current_version_id AS is_current,
    max(version_number) FILTER (source = 'assistant_edit') OVER (PARTITION BY document_id) AS latest_edit_number
FROM document_versions v JOIN matter_documents USING (document_id)
