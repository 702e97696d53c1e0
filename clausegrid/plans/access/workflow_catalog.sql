SELECT w.user_id, workflow_id, origin, allow_edit,
    if(origin = 'shared', coalesce(nullif(display_name, ''), nullif(email, '')), NULL) AS shared_by_name,
    listed, type = 'assistant' AND coalesce(prompt_md, '') <> '' AS usable_as_prompt, practice
FROM usable_workflows w
LEFT JOIN user_profiles sharer ON sharer.user_id = own_share.shared_by_user_id
