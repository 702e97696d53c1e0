SELECT review_id,
    coalesce(len(list_distinct(document_ids)), count(DISTINCT document_id)) AS document_count,
    if(document_ids IS NULL, 'cells', 'list') AS basis
FROM tabular_reviews LEFT JOIN tabular_cells USING (review_id)
GROUP BY review_id, document_ids
