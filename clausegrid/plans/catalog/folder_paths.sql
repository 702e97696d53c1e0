WITH longest AS (
    FROM folder_walks QUALIFY row_number() OVER (PARTITION BY folder_id ORDER BY len(trail) DESC) = 1
)
SELECT folder_id, path, len(trail)::INT AS depth, trail[-1] AS top_folder_id,
    CASE WHEN next_id IS NULL THEN 'root' WHEN list_contains(trail, next_id) THEN 'loop'
         ELSE 'missing_parent' END AS ending,
    row_number() OVER (PARTITION BY project_id, parent_folder_id ORDER BY name, folder_id)::INT AS sibling_rank
FROM longest JOIN project_subfolders USING (folder_id, project_id)
