SELECT 'no_current_version' AS problem, document_id AS record_id
FROM matter_documents ANTI JOIN current_versions USING (document_id)
WHERE status = 'ready'
UNION ALL
SELECT 'lost_file', document_id FROM current_versions WHERE content IS NULL
UNION ALL
SELECT 'foreign_folder', document_id
FROM matter_documents ANTI JOIN project_subfolders USING (folder_id, project_id)
WHERE folder_id IS NOT NULL
UNION ALL
SELECT 'repeated_number', version_id
FROM document_versions
QUALIFY count(version_number) OVER (PARTITION BY document_id, version_number) > 1
UNION ALL
SELECT 'superseded_cell', cell_id FROM tabular_cells ANTI JOIN live_cells USING (cell_id)
UNION ALL
SELECT 'orphan_cell', cell_id
FROM tabular_cells c LEFT JOIN review_columns configured USING (review_id, column_index)
WHERE configured.review_id IS NULL OR document_id NOT IN (SELECT document_id FROM matter_documents)
UNION ALL
SELECT 'stale_answer', cell_id
FROM live_cells c JOIN current_versions v USING (document_id)
WHERE finished AND v.created_at > c.created_at
