-- uses: addressed_citations
WITH best AS (
    SELECT address, latitude, longitude, count(DISTINCT ticket_number) AS support
    FROM addressed_citations
    WHERE is_point AND ticket_number IS NOT NULL
    GROUP BY address, latitude, longitude
    QUALIFY 1 = row_number() OVER (PARTITION BY address ORDER BY support DESC, latitude, longitude)
)
SELECT DISTINCT
    ticket_number,
    address,
    best.latitude::DOUBLE AS latitude,
    best.longitude::DOUBLE AS longitude,
    coalesce(support, 0) AS support
FROM addressed_citations
LEFT JOIN best USING (address)
WHERE NOT is_point AND ticket_number IS NOT NULL AND address IS NOT NULL
