-- uses: fact_citation, fact_occupancy, dim_date, dim_time_of_day, dim_agency, dim_violation
-- uses: dim_location, dim_meter, dim_vehicle
SELECT 'dim_agency' AS table_name, count(*) AS row_count FROM dim_agency
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_time_of_day', count(*) FROM dim_time_of_day
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'dim_meter', count(*) FROM dim_meter
UNION ALL SELECT 'dim_vehicle', count(*) FROM dim_vehicle
UNION ALL SELECT 'dim_violation', count(*) FROM dim_violation
UNION ALL SELECT 'fact_citation', count(*) FROM fact_citation
UNION ALL SELECT 'fact_occupancy', count(*) FROM fact_occupancy
