-- uses: profile_columns
SELECT
    dataset AS table_name,
    column_name,
    'string' AS data_type,
    'unchanged' AS change,
    row_count - null_count AS filled_count
FROM profile_columns
