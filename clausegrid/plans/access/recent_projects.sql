SELECT members.user_id,
    row_number() OVER (PARTITION BY members.user_id ORDER BY updated_at DESC, project_id)::INT AS list_rank,
    project_id, name, updated_at
FROM members JOIN projects USING (project_id)
QUALIFY list_rank <= 5
