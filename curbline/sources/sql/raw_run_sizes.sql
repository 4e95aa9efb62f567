SELECT dataset, run_id, count(*) AS row_count
FROM (
    SELECT 'parking_citations' AS dataset, run_id FROM parking_citations
    UNION ALL SELECT 'parking_inventory_policies', run_id FROM parking_inventory_policies
    UNION ALL SELECT 'meter_occupancy', run_id FROM meter_occupancy
)
GROUP BY dataset, ROLLUP (run_id)
