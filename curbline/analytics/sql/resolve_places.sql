-- uses: addressed_citations
WITH RECURSIVE links AS (
    SELECT DISTINCT address, [latitude, longitude] AS point
    FROM addressed_citations
    WHERE is_point AND address IS NOT NULL
),
reached (address, origin) AS (
    SELECT address, address FROM links
    UNION
    SELECT onward.address, origin
    FROM reached
    JOIN links USING (address)
    JOIN links onward USING (point)
    WHERE origin < onward.address
),
placed AS (
    SELECT address, min(origin) AS place_address FROM reached GROUP BY ALL
)
SELECT *
FROM placed
JOIN (
    SELECT
        place_address,
        count(DISTINCT address) AS place_addresses,
        count(DISTINCT point) AS place_points
    FROM placed
    JOIN links USING (address)
    GROUP BY ALL
) USING (place_address)
