SELECT project_id, members.user_id, chat_id,
    row_number() OVER (PARTITION BY project_id, members.user_id ORDER BY created_at DESC, chat_id)::INT AS list_rank,
    title, created_at, chats.user_id = members.user_id AS is_own
FROM chats JOIN members USING (project_id)
WHERE review_id IS NULL
