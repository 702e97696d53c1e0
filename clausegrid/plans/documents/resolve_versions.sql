SELECT q.request_id,
    CASE WHEN d.document_id IS NULL THEN 'denied' WHEN v.version_id IS NULL THEN 'no_file'
         WHEN pin.text <> '' THEN 'pinned' ELSE 'current' END AS outcome,
    v.version_id, version_number,
    if(file_type IN ('docx', 'doc') AND pdf_storage_path <> '', pdf_storage_path, storage_path) AS display_path
FROM requests q
LEFT JOIN body_strings pin ON pin.request_id = q.request_id AND field = 'version_id'
LEFT JOIN readers r ON kind = 'document' AND resource_id = target_id AND r.user_id = q.user_id
LEFT JOIN matter_documents d ON d.document_id = resource_id
LEFT JOIN document_versions v ON v.document_id = d.document_id AND storage_path <> ''
    AND v.version_id = coalesce(nullif(pin.text, ''), current_version_id)
WHERE action = 'open_document'
