WITH landed (dataset, run_id, key, content) AS (
    SELECT 'parking_citations', run_id, ticket_number, to_json(t) FROM parking_citations t
    UNION ALL
    SELECT 'parking_inventory_policies', run_id, spaceid, to_json(t)
    FROM parking_inventory_policies t
    UNION ALL SELECT 'meter_occupancy', run_id, spaceid, to_json(t) FROM meter_occupancy t
)
SELECT
    dataset,
    run_id,
    count(*) AS row_count,
    count(*) - count(DISTINCT content) AS repeated_rows,
    count(DISTINCT key) AS distinct_keys,
    count(DISTINCT key) FILTER (run_id = first_run) AS new_keys,
    distinct_keys < 0.9 * max(distinct_keys) OVER (PARTITION BY dataset ORDER BY run_id)
        AS is_partial
FROM (SELECT *, min(run_id) OVER (PARTITION BY dataset, key) AS first_run FROM landed)
GROUP BY dataset, run_id
