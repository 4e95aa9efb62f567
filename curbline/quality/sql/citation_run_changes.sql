WITH sides AS (
    SELECT *, run_id = min(run_id) OVER () AS in_old, run_id = max(run_id) OVER () AS in_new
    FROM parking_citations
    QUALIFY ticket_number IS NOT NULL AND (in_old OR in_new)
),
differing AS (
    SELECT DISTINCT ticket_number, name
    FROM sides
    UNPIVOT INCLUDE NULLS (
        value FOR name IN (COLUMNS(* EXCLUDE (ticket_number, run_id, in_old, in_new)))
    )
    GROUP BY ticket_number, name, value
    HAVING bool_or(in_old) <> bool_or(in_new)
),
names AS (
    SELECT ticket_number, string_agg(name, ',' ORDER BY cid) AS listed
    FROM differing
    JOIN pragma_table_info('parking_citations') USING (name)
    GROUP BY ALL
)
SELECT
    ticket_number,
    if(bool_or(in_old), if(bool_or(in_new), 'updated', 'deleted'), 'inserted') AS change,
    if(change = 'updated', listed, NULL) AS changed_columns
FROM sides
JOIN names USING (ticket_number)
GROUP BY ticket_number, listed
