WITH browsable AS (
    SELECT members.user_id, document_id, project_id, filename, file_type
    FROM matter_documents JOIN members USING (project_id)
    UNION ALL
    SELECT user_id, document_id, project_id, filename, file_type FROM matter_documents WHERE project_id IS NULL
),
found AS (
    SELECT request_id, document_id, project_id
    FROM directory_searches JOIN browsable USING (user_id)
    WHERE contains(lower(filename), wanted) AND (wanted_type IS NULL OR wanted_type = file_type)
)
SELECT request_id, 'document' AS kind, document_id AS item_id, true AS direct FROM found
UNION ALL
SELECT s.request_id, 'project', p.project_id,
    contains(lower(name), wanted) OR coalesce(contains(lower(cm_number), wanted), false) AS direct
FROM directory_searches s JOIN members USING (user_id) JOIN projects p USING (project_id)
WHERE direct OR EXISTS (FROM found WHERE found.request_id = s.request_id AND found.project_id = p.project_id)
