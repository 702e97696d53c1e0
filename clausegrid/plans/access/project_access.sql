SELECT project_id, members.user_id, members.user_id = projects.user_id AS is_owner
FROM members JOIN projects USING (project_id)
