-- uses: keyed_citations
WITH facts AS (
    SELECT
        ticket_number, fine_amount, date_key, agency, meter_id,
        time_of_day_key, violation_key, location_key, vehicle_key,
        bool_or(run_id = (SELECT min(run_id) FROM parking_citations)) AS was_there,
        bool_or(run_id = (SELECT max(run_id) FROM parking_citations)) AS is_there
    FROM keyed_citations
    GROUP BY ALL
)
SELECT
    coalesce(strftime(date_key, '%Y-%m'), 'unknown') AS issue_month,
    CASE
        WHEN NOT bool_or(was_there) THEN 'added'
        WHEN NOT bool_or(is_there) THEN 'dropped'
        WHEN bool_and(was_there = is_there) THEN 'untouched'
        ELSE 'rewritten'
    END AS action,
    count(*) FILTER (was_there) AS rows_before,
    count(*) FILTER (is_there) AS rows_after,
    (sum(fine_amount) FILTER (is_there))::DECIMAL(20, 2) AS fines_after
FROM facts
WHERE was_there OR is_there
GROUP BY ALL
