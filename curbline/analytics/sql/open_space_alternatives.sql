-- uses: readings, space_points
WITH spaces AS (
    SELECT * FROM space_points JOIN readings USING (spaceid) WHERE next_time IS NULL
),
pairs AS (
    SELECT
        o.spaceid,
        v.spaceid AS open_spaceid,
        2 * 6371000 * asin(sqrt(
            sin(radians(v.north - o.north) / 2) ^ 2
            + cos(radians(o.north)) * cos(radians(v.north)) * sin(radians(v.east - o.east) / 2) ^ 2
        )) AS distance_m
    FROM spaces o
    JOIN spaces v ON v.north BETWEEN o.north - 5e-3 AND o.north + 5e-3
    WHERE o.occupancystate = 'OCCUPIED' AND v.occupancystate = 'VACANT' AND distance_m <= 500
)
SELECT
    spaceid,
    row_number() OVER (PARTITION BY spaceid ORDER BY round(distance_m, 2), open_spaceid)::INTEGER
        AS position,
    open_spaceid,
    distance_m,
    (SELECT count(DISTINCT ticket_number) FROM parking_citations WHERE meter_id = open_spaceid)
        AS open_tickets
FROM pairs
QUALIFY position <= 3
