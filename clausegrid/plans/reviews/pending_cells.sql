WITH grid_rows AS (
    SELECT review_id, document_id
    FROM tabular_cells JOIN tabular_reviews r USING (review_id)
    SEMI JOIN readers ON kind = 'document' AND resource_id = document_id AND readers.user_id = r.user_id
    UNION
    SELECT review_id, document_id
    FROM tabular_reviews ANTI JOIN tabular_cells USING (review_id) JOIN matter_documents USING (project_id)
)
SELECT review_id, document_id, column_index, if(status = 'done', 'empty', coalesce(status, 'missing')) AS reason
FROM grid_rows JOIN review_columns USING (review_id) LEFT JOIN live_cells USING (review_id, document_id, column_index)
WHERE finished IS NOT true
