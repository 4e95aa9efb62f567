-- uses: typed_citations
WITH versions AS (
    SELECT *, struct_update(raw, run_id := NULL) AS content
    FROM typed_citations
    WHERE ticket_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_number, run_id ORDER BY raw) = 1
),
compared AS (
    SELECT
        *,
        content IS DISTINCT FROM lag(content) OVER (PARTITION BY ticket_number ORDER BY run_id)
            AS is_new
    FROM versions
)
SELECT
    ticket_number, issue_date, meter_id, make, location, fine_amount,
    min(run_id) OVER ticket AS first_run_id,
    max(run_id) OVER ticket AS last_run_id,
    count(*) FILTER (is_new) OVER ticket - 1 AS revisions
FROM compared
WINDOW ticket AS (PARTITION BY ticket_number)
QUALIFY run_id = last_run_id
