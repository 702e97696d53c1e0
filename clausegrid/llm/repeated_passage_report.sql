-- The result of queries.repeated_passage_report, for DuckDB.
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
), repeated AS (
    SELECT doc_id, place, true AS starts_repeat FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1
), judged AS (
    SELECT doc_id, place, word,
        count(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 0 AS removed
    FROM words LEFT JOIN repeated USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
