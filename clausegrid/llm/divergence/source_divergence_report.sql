-- The source divergence report for DuckDB, over the dense table of all sources and kept terms.
WITH texts AS (
    SELECT row_number() OVER () AS text_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT text_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) AS lang_count FROM uses GROUP BY ALL HAVING count(DISTINCT text_no) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), dense AS (
    SELECT lang, source, term, lang_count, count(text_no) AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT lang, source, term, n,
           1 + 1000000000 * (n + 5) // sum(n + 5) OVER of_source AS p,
           1 + 1000000000 * (lang_count + 5) // sum(lang_count + 5) OVER of_source AS q
    FROM dense
    WINDOW of_source AS (PARTITION BY lang, source)
), findings AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(own.p - other.p)), 0) AS value
    FROM sources a
    JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares own ON own.lang = a.lang AND own.source = a.source
    LEFT JOIN shares other ON other.lang = b.lang AND other.source = b.source AND other.term = own.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 50
