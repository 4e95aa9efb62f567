-- uses: location_mentions
SELECT
    *,
    row_number() OVER (
        PARTITION BY latitude, longitude ORDER BY source_origin DESC, address
    )::INTEGER AS address_rank
FROM (SELECT DISTINCT * FROM location_mentions)
QUALIFY address_rank <= 3
