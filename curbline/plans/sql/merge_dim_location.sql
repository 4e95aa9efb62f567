-- uses: address_candidates
SELECT
    md5(lat8 || chr(31) || lon8) AS location_key,
    later[2] AS address_number_street,
    lat8::DOUBLE AS latitude,
    lon8::DOUBLE AS longitude,
    later[1] AS source_origin,
    CASE WHEN early IS NULL THEN 'inserted' WHEN early = later THEN 'unchanged' ELSE 'updated' END
        AS change
FROM (
    SELECT
        lat8,
        lon8,
        first(shown ORDER BY source_origin DESC, address) AS later,
        first(shown ORDER BY source_origin DESC, address) FILTER (run_id < '20230301_000000')
            AS early
    FROM (
        SELECT *, [source_origin, coalesce(address, 'UNKNOWN ADDRESS')] AS shown
        FROM address_candidates
    )
    GROUP BY ALL
)
