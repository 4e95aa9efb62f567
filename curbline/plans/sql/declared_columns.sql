SELECT *
FROM (
    SELECT 'parking_citations', name FROM pragma_table_info('parking_citations')
    UNION ALL
    SELECT 'parking_inventory_policies', name FROM pragma_table_info('parking_inventory_policies')
    UNION ALL SELECT 'meter_occupancy', name FROM pragma_table_info('meter_occupancy')
) AS listed (dataset, column_name)
WHERE column_name <> 'run_id'
