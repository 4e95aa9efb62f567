-- uses: declared_columns, feed_records
WITH found AS (
    SELECT dataset, lower(key) AS column_name, count(record ->> key) AS filled_count
    FROM (SELECT *, unnest(json_keys(record)) AS key FROM feed_records)
    GROUP BY ALL
)
SELECT
    dataset AS table_name,
    column_name,
    'string' AS data_type,
    CASE
        WHEN listed.dataset IS NULL THEN 'added'
        WHEN found.dataset IS NULL THEN 'missing'
        ELSE 'unchanged'
    END AS change,
    coalesce(filled_count, 0) AS filled_count
FROM declared_columns listed
FULL JOIN found USING (dataset, column_name)
