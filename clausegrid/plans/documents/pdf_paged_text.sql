WITH paged AS (
    SELECT version_id, number,
        coalesce(array_to_string(list_transform(items, lambda item: coalesce(item, '')), ' '), '') AS whole,
        nullif(trim(array_to_string(items, ' '), characters), '') AS trimmed
    FROM document_versions, unnest(page_items) WITH ORDINALITY t(items, number), white_space
)
SELECT version_id, count(number)::INT AS page_count,
    coalesce(string_agg('[Page ' || number || e']\n' || whole, e'\n\n' ORDER BY number), '') AS chat_text,
    coalesce(string_agg('## Page ' || number || e'\n\n' || trimmed, e'\n\n' ORDER BY number), '') AS review_text
FROM document_versions LEFT JOIN paged USING (version_id)
WHERE page_items IS NOT NULL
GROUP BY version_id
