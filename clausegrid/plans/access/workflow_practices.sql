SELECT user_id, practice, count(*) AS workflow_count, count(*) FILTER (allow_edit) AS editable_count
FROM usable_workflows
WHERE listed AND practice <> ''
GROUP BY ALL
