-- uses: feed_records
SELECT field, record ->> field AS text, count(*) AS row_count
FROM (SELECT *, unnest(json_keys(record)) AS field FROM feed_records)
WHERE dataset = 'parking_inventory_policies'
GROUP BY ALL
