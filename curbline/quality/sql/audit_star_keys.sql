-- uses: fact_citation, fact_occupancy, dim_date, dim_time_of_day, dim_agency, dim_violation
-- uses: dim_location, dim_meter, dim_vehicle
WITH children AS (
    SELECT 'fact_citation' AS child_table, *
    FROM (SELECT COLUMNS('_key$')::VARCHAR FROM fact_citation)
    UNPIVOT INCLUDE NULLS (value FOR key_column IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_occupancy', *
    FROM (SELECT COLUMNS(* EXCLUDE (occupancy_key))::VARCHAR FROM fact_occupancy)
    UNPIVOT INCLUDE NULLS (value FOR key_column IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_meter', 'location_key', location_key FROM dim_meter
),
parents (key_column, value) AS (
    SELECT 'date_key', date_key::VARCHAR FROM dim_date
    UNION ALL SELECT 'agency_key', agency_key::VARCHAR FROM dim_agency
    UNION ALL SELECT 'meter_key', meter_key FROM dim_meter
    UNION ALL SELECT 'time_of_day_key', time_of_day_key FROM dim_time_of_day
    UNION ALL SELECT 'violation_key', violation_key FROM dim_violation
    UNION ALL SELECT 'location_key', location_key FROM dim_location
    UNION ALL SELECT 'vehicle_key', vehicle_key FROM dim_vehicle
)
SELECT
    child_table,
    key_column,
    count(*) AS child_rows,
    count(*) - count(value) AS null_rows,
    count(value) FILTER (parent_rows IS NULL) AS orphan_rows,
    count(DISTINCT value) FILTER (parent_rows IS NULL) AS orphan_keys,
    count(*) FILTER (parent_rows > 1) AS ambiguous_rows
FROM children
LEFT JOIN (SELECT *, count(*) AS parent_rows FROM parents GROUP BY ALL) USING (key_column, value)
GROUP BY ALL
