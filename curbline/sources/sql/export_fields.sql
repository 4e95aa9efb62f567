-- The export's data lines, each split into its fields.
SELECT
    line_id,
    run_id,
    [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
FROM occupancy_export
WHERE csv_line NOT IN ('', 'SpaceID,EventTime_UTC,OccupancyState')
