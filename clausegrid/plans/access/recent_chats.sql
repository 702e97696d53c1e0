WITH candidates AS (
    SELECT user_id, chat_id FROM chats
    UNION
    SELECT projects.user_id, chat_id FROM chats JOIN projects USING (project_id)
)
SELECT candidates.user_id,
    row_number() OVER (PARTITION BY candidates.user_id ORDER BY created_at DESC, chat_id)::INT AS list_rank,
    chat_id, title, created_at
FROM candidates JOIN chats USING (chat_id)
WHERE review_id IS NULL
QUALIFY list_rank <= 20
