SELECT cell_id, form, summary, flag,
    CASE WHEN json_type(parsed, '$.reasoning') = 'VARCHAR' THEN parsed ->> '$.reasoning'
         WHEN form <> 'none' THEN '' END AS reasoning
FROM answers
