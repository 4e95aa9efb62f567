-- uses: raw_run_sizes
SELECT
    dataset,
    run_id,
    if(run_id < '20230214_060000', 'expired', 'kept') AS action,
    row_count AS rows_before,
    if(action = 'kept', row_count, 0) AS rows_after
FROM raw_run_sizes
WHERE run_id IS NOT NULL
