WITH tallies AS (
    SELECT review_id, column_index,
        count(cell_id) AS cell_count,
        count(*) FILTER (c.finished) AS finished,
        count(*) FILTER (status = 'error') AS errors,
        count(*) FILTER (c.finished AND flag = 'red') AS red,
        count(*) FILTER (c.finished AND flag = 'yellow') AS yellow,
        count(*) FILTER (c.finished AND flag = 'green') AS green,
        count(*) FILTER (c.finished AND flag = 'grey') AS grey,
        count(*) FILTER (c.finished AND flag IS NULL) AS unflagged
    FROM review_columns LEFT JOIN live_cells c USING (review_id, column_index)
    GROUP BY ALL
)
SELECT *, red / nullif(finished, 0) AS red_share,
    row_number() OVER (PARTITION BY review_id ORDER BY red DESC, yellow DESC, column_index)::INT AS risk_rank
FROM tallies
