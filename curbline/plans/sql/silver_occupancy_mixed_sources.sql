-- uses: export_snapshots, sensor_events
SELECT
    spaceid,
    eventtime,
    occupancystate,
    count(*) FILTER (NOT from_csv) AS paged_rows,
    count(*) FILTER (from_csv) AS csv_rows,
    min(run_id) AS first_run_id
FROM (
    SELECT *, false AS from_csv FROM sensor_events
    UNION ALL SELECT * REPLACE (eventtime::TIMESTAMP AS eventtime), true FROM export_snapshots
)
WHERE spaceid IS NOT NULL AND eventtime IS NOT NULL
GROUP BY ALL
