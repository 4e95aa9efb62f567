-- Raw inventory rows with the coordinates in latlng, as doubles and rounded to eight decimals.
SELECT
    * EXCLUDE (lat_text, lon_text),
    try_cast(lat_text AS DOUBLE) AS latitude,
    try_cast(lon_text AS DOUBLE) AS longitude,
    try_cast(lat_text AS DECIMAL(38, 8)) AS lat8,
    try_cast(lon_text AS DECIMAL(38, 8)) AS lon8
FROM (
    SELECT
        *,
        regexp_extract(try_cast(latlng AS JSON) ->> '$.latitude', '^ *([+-]?\d+(\.\d+)?) *$', 1)
            AS lat_text,
        regexp_extract(try_cast(latlng AS JSON) ->> '$.longitude', '^ *([+-]?\d+(\.\d+)?) *$', 1)
            AS lon_text
    FROM parking_inventory_policies
)
