-- uses: address_candidates
SELECT
    md5(lat8 || chr(31) || lon8) AS location_key,
    coalesce(first(address ORDER BY source_origin DESC, address), 'UNKNOWN ADDRESS')
        AS address_number_street,
    lat8::DOUBLE AS latitude,
    lon8::DOUBLE AS longitude
FROM address_candidates
GROUP BY lat8, lon8
