-- uses: declared_columns
-- What each run adds to its staging table.
SELECT
    'staging_' || dataset AS table_name,
    'raw_' || dataset AS view_name,
    (SELECT count(*)::INTEGER FROM declared_columns WHERE dataset = landed.dataset) AS column_count,
    count(*) AS row_count,
    count(*) FILTER (json_type(try_cast(text AS JSON)) = 'OBJECT') AS json_rows,
    run_id
FROM (
    SELECT 'parking_citations', run_id, geocodelocation FROM parking_citations
    UNION ALL SELECT 'parking_inventory_policies', run_id, latlng FROM parking_inventory_policies
    UNION ALL SELECT 'meter_occupancy', run_id, NULL FROM meter_occupancy
) AS landed (dataset, run_id, text)
GROUP BY dataset, run_id
