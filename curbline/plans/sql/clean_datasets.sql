-- uses: raw_run_sizes, declared_columns, audit_cast_failures
SELECT
    dataset,
    row_count AS bronze_rows,
    row_count AS silver_rows,
    (SELECT count(*)::INTEGER FROM declared_columns WHERE dataset = sizes.dataset) AS column_count,
    (
        SELECT coalesce(sum(row_count), 0)::BIGINT
        FROM audit_cast_failures
        WHERE dataset = sizes.dataset
    ) AS values_nulled
FROM raw_run_sizes sizes
WHERE run_id IS NULL
