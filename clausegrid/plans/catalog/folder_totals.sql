SELECT trail[-1] AS folder_id,
    count(DISTINCT w.folder_id) - 1 AS subfolder_count,
    count(document_id) FILTER (len(trail) = 1) AS direct_documents,
    count(document_id) AS total_documents,
    coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM folder_walks w LEFT JOIN matter_documents USING (folder_id, project_id)
GROUP BY trail[-1]
