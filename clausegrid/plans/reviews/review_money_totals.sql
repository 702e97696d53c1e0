WITH bare AS (
    SELECT review_id, column_index, document_id,
        trim(regexp_replace(summary, '\[\[page:\d+\|\|(\[[^\]]*\]|[^\[\]])+\]\]', '', 'gi'), characters) AS value
    FROM live_cells JOIN review_columns USING (review_id, column_index)
    WHERE finished AND format = 'monetary_amount'
),
amounts AS (
    SELECT *, value[1] AS symbol, try_cast(replace(value[2:], ',', '') AS DECIMAL(38, 6)) AS amount
    FROM bare
    WHERE regexp_full_match(value, '[$€£¥]-?(\d{1,30}|\d{1,3}(,\d{3}){1,9})(\.\d{1,6})?')
)
SELECT review_id, column_index, symbol, count(*) AS amount_count, sum(amount) AS total, max(amount) AS largest,
    first(document_id ORDER BY amount DESC, document_id) AS largest_document_id
FROM amounts
GROUP BY ALL
