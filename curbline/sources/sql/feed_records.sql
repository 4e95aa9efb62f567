-- The payloads of all three feeds that are one JSON object, with their position in the feed.
SELECT *
FROM (
    SELECT
        dataset,
        row_id,
        row_number() OVER (PARTITION BY dataset ORDER BY row_id) - 1 AS position,
        try_cast(payload AS JSON) AS record
    FROM (
        SELECT 'parking_citations' AS dataset, * FROM citation_feed
        UNION ALL SELECT 'parking_inventory_policies', * FROM inventory_feed
        UNION ALL SELECT 'meter_occupancy', * FROM occupancy_feed
    )
)
WHERE json_type(record) = 'OBJECT'
