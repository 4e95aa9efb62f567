SELECT row_number() OVER (ORDER BY row_id) - 1 AS position, row_id, payload
FROM inventory_feed
QUALIFY position // 1000 = (count(*) OVER () - 1) // 1000
ORDER BY position
