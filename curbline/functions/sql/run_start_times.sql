SELECT
    run_id,
    count(*) AS row_count,
    try_strptime(run_id, '%Y%m%d_%H%M%S') AS started_at,
    strftime(started_at, '%Y%m%d_%H%M%S') AS stamp
FROM meter_occupancy
GROUP BY run_id
