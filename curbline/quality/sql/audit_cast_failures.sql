-- uses: typed_citations, typed_occupancy
SELECT
    if(column_name = 'eventtime', 'meter_occupancy', 'parking_citations') AS dataset,
    column_name,
    raw_value,
    count(*) AS row_count,
    min(run_id) AS first_run_id
FROM (
    SELECT 'eventtime', raw_eventtime, run_id FROM typed_occupancy WHERE eventtime IS NULL
    UNION ALL
    SELECT 'issue_date', raw.issue_date, run_id FROM typed_citations WHERE issue_date IS NULL
    UNION ALL SELECT 'agency', raw.agency, run_id FROM typed_citations WHERE agency IS NULL
    UNION ALL
    SELECT 'fine_amount', raw.fine_amount, run_id FROM typed_citations WHERE fine_amount IS NULL
    UNION ALL SELECT 'loc_lat', raw.loc_lat, run_id FROM typed_citations WHERE loc_lat IS NULL
    UNION ALL SELECT 'loc_long', raw.loc_long, run_id FROM typed_citations WHERE loc_long IS NULL
) AS nulled (column_name, raw_value, run_id)
WHERE raw_value IS NOT NULL
GROUP BY ALL
