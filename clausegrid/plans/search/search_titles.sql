WITH listed_items AS (
    SELECT readers.user_id, kind, resource_id AS item_id, title, route = 1 AS is_own
    FROM readers JOIN (
        SELECT 'review' AS kind, review_id AS resource_id, title FROM tabular_reviews
        UNION ALL
        SELECT 'chat', chat_id, title FROM chats
    ) USING (kind, resource_id)
    UNION ALL
    SELECT user_id, 'workflow', workflow_id, title, origin = 'own' FROM usable_workflows WHERE listed
)
SELECT request_id, kind, item_id, title, is_own
FROM directory_searches JOIN listed_items USING (user_id)
WHERE contains(lower(coalesce(title, '')), wanted)
