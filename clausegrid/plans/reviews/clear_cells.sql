WITH targets AS (
    SELECT DISTINCT target_id AS review_id, entry.value ->> '$' AS document_id, true AS named
    FROM (
        FROM requests q SEMI JOIN readers r ON kind = 'review' AND resource_id = target_id AND r.user_id = q.user_id
        WHERE action = 'clear_cells' AND json_type(body, '$.document_ids') = 'ARRAY'
    ), json_each(body, '$.document_ids') AS entry
    WHERE entry.type = 'VARCHAR'
)
SELECT cell_id, named IS NOT NULL AS cleared,
    if(named, 'pending', status) AS status,
    if(named, NULL, content) AS content
FROM tabular_cells LEFT JOIN targets USING (review_id, document_id)
