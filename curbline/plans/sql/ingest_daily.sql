-- uses: declared_columns, extracted_records
SELECT
    dataset,
    column_name,
    '20230316_060000' AS run_id,
    count(record) AS row_count,
    count(record ->> column_name) AS filled_count
FROM declared_columns
LEFT JOIN extracted_records USING (dataset)
GROUP BY ALL
