-- uses: addressed_citations, space_points
WITH points AS (
    SELECT latitude, longitude, count(DISTINCT ticket_number) AS tickets
    FROM addressed_citations
    ANTI JOIN parking_inventory_policies ON meter_id = spaceid
    WHERE is_point
    GROUP BY ALL
),
nearest AS (
    SELECT
        latitude,
        longitude,
        spaceid,
        2 * 6371000 * asin(sqrt(
            sin(radians(north - latitude) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(north)) * sin(radians(east - longitude) / 2) ^ 2
        )) AS distance_m
    FROM points
    JOIN space_points ON north BETWEEN latitude - 5e-4 AND latitude + 5e-4
    WHERE distance_m <= 50
    QUALIFY 1 = row_number() OVER (
        PARTITION BY latitude, longitude ORDER BY round(distance_m, 2), spaceid
    )
)
SELECT * FROM points LEFT JOIN nearest USING (latitude, longitude)
