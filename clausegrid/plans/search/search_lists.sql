WITH shown AS (
    SELECT search_id, query, review_id AS item_id, title, route = 1 AS is_own
    FROM list_searches s JOIN readers USING (user_id) JOIN tabular_reviews r ON review_id = resource_id
    WHERE list_name = 'reviews' AND kind = 'review'
        AND (coalesce(s.project_id, '') = '' OR s.project_id = r.project_id)
        AND CASE tab WHEN 'in-project' THEN r.project_id IS NOT NULL
                     WHEN 'standalone' THEN r.project_id IS NULL ELSE true END
    UNION ALL
    SELECT search_id, query, chat_id, title, route = 1
    FROM list_searches s JOIN readers USING (user_id) JOIN chats c ON chat_id = resource_id
    WHERE list_name = 'chats' AND kind = 'chat' AND (coalesce(s.project_id, '') = '' OR s.project_id = c.project_id)
    UNION ALL
    SELECT search_id, query, workflow_id, title, origin = 'own'
    FROM list_searches s JOIN usable_workflows w USING (user_id)
    WHERE list_name = 'workflows'
        AND (coalesce(s.practice, '') = '' OR s.practice = w.practice)
        AND (coalesce(workflow_type, '') = '' OR workflow_type = type)
        AND CASE tab WHEN 'hidden' THEN NOT listed WHEN 'builtin' THEN is_system AND listed
                     WHEN 'custom' THEN NOT is_system ELSE listed END
)
SELECT search_id, item_id, title, is_own
FROM shown, white_space
WHERE contains(lower(coalesce(title, '')), lower(trim(coalesce(query, ''), characters)))
