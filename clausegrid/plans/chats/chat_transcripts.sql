WITH texts AS (
    SELECT message_id, string_agg(text, '' ORDER BY event_no) AS text
    FROM message_events
    WHERE type = 'content'
    GROUP BY message_id
    UNION ALL
    SELECT message_id, try_cast(content AS JSON) ->> '$'
    FROM chat_messages
    WHERE role = 'user' AND json_type(try_cast(content AS JSON)) = 'VARCHAR'
)
SELECT chat_id, count(*)::INT AS message_count, min(created_at) AS started_at, max(created_at) AS last_at,
    string_agg(role || ': ' || coalesce(text, ''), e'\n\n' ORDER BY created_at, message_id) AS transcript
FROM chat_messages LEFT JOIN texts USING (message_id)
GROUP BY chat_id
