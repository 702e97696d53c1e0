WITH axes AS (
    SELECT review_id, 'row' AS axis,
        row_number() OVER (PARTITION BY review_id ORDER BY created_at, document_id)::INT - 1 AS grid_position,
        document_id, NULL::INT AS column_index, filename AS heading
    FROM (SELECT DISTINCT review_id, document_id FROM tabular_cells SEMI JOIN tabular_reviews USING (review_id))
    JOIN matter_documents USING (document_id)
    UNION ALL
    SELECT review_id, 'column', row_number() OVER (PARTITION BY review_id ORDER BY column_index)::INT - 1,
        NULL, column_index, name
    FROM review_columns
)
SELECT *, coalesce(max(column_index) OVER (PARTITION BY review_id) + 1, 0) AS next_index FROM axes
