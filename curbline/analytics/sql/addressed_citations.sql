-- uses: typed_citations
-- Each citation row's tidied address and rounded position, and whether that is a point.
SELECT
    ticket_number,
    meter_id,
    nullif(regexp_replace(trim(upper(location), ' '), ' +', ' ', 'g'), '') AS address,
    try_cast(lat8 AS DECIMAL(11, 8)) AS latitude,
    try_cast(lon8 AS DECIMAL(11, 8)) AS longitude,
    coalesce(lat8 <> 0 AND lon8 <> 0 AND abs(lat8) <= 90 AND abs(lon8) <= 180, false) AS is_point
FROM typed_citations
