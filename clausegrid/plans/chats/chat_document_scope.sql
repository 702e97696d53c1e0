WITH mentions AS (
    SELECT chat_id, document_id, type FROM message_events WHERE type IN ('doc_created', 'doc_edited')
    UNION ALL
    SELECT chat_id, unnest(files).document_id, 'file' FROM chat_messages
)
SELECT chat_id, document_id,
    bool_or(type = 'file') AS attached, bool_or(type = 'doc_created') AS created, bool_or(type = 'doc_edited') AS edited
FROM mentions JOIN chats USING (chat_id) JOIN matter_documents USING (document_id, user_id)
WHERE chats.project_id IS NULL AND review_id IS NULL AND status = 'ready'
GROUP BY ALL
