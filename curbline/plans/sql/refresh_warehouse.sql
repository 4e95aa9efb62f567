-- uses: raw_run_sizes, gold_row_counts
SELECT 'gold' AS layer, * FROM gold_row_counts
UNION ALL SELECT 'silver', dataset, row_count FROM raw_run_sizes WHERE run_id IS NULL
UNION ALL SELECT 'staging', 'staging_' || dataset, row_count FROM raw_run_sizes WHERE run_id IS NULL
