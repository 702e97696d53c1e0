SELECT project_id, members.user_id, members.user_id = projects.user_id AS is_owner,
    count(*) FILTER (kind = 'document') AS document_count,
    count(*) FILTER (kind = 'chat') AS chat_count,
    count(*) FILTER (kind = 'review') AS review_count
FROM members JOIN projects USING (project_id) LEFT JOIN resources USING (project_id)
GROUP BY ALL
