WITH cells AS (
    SELECT 'parking_citations' AS dataset, column_name, value
    FROM parking_citations
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (run_id))))
    UNION ALL
    SELECT 'parking_inventory_policies', column_name, value
    FROM parking_inventory_policies
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (run_id))))
    UNION ALL
    SELECT 'meter_occupancy', column_name, value
    FROM meter_occupancy
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (run_id))))
)
SELECT
    dataset,
    column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY frequency DESC, value) AS top_value,
    max(frequency) AS top_count
FROM (
    SELECT *, count(value) OVER (PARTITION BY dataset, column_name, value) AS frequency FROM cells
)
GROUP BY ALL
