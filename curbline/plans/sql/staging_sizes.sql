-- uses: staged_runs
SELECT
    table_name,
    view_name,
    column_count,
    sum(row_count)::BIGINT AS row_count,
    sum(json_rows)::BIGINT AS json_rows
FROM staged_runs
GROUP BY ALL
