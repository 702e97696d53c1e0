WITH updates AS (
    SELECT stream_id, seq, target_id, try_cast(trim(text[6:], characters) AS JSON) AS sent
    FROM stream_events, white_space
    WHERE channel = 'grid' AND event_type = 'line' AND starts_with(text, 'data:')
)
SELECT target_id AS review_id,
    sent ->> '$.document_id' AS document_id,
    try_cast(sent ->> '$.column_index' AS INT) AS column_index,
    if(json_type(sent, '$.status') = 'VARCHAR', sent ->> '$.status', NULL) AS status,
    if(json_type(sent, '$.content.summary') = 'VARCHAR', sent ->> '$.content.summary', NULL) AS summary,
    if(json_type(sent, '$.content.flag') = 'VARCHAR', sent ->> '$.content.flag', NULL) AS flag
FROM updates
WHERE (sent ->> '$.type') = 'cell_update'
    AND json_type(sent, '$.document_id') = 'VARCHAR'
    AND json_type(sent, '$.column_index') IN ('BIGINT', 'UBIGINT')
QUALIFY row_number() OVER (PARTITION BY review_id, document_id, column_index ORDER BY stream_id DESC, seq DESC) = 1
