SELECT row_number() OVER (ORDER BY row_id) - 1 AS position, row_id, payload
FROM citation_feed
QUALIFY position // 1000 = count(*) OVER () // 2000
ORDER BY position
