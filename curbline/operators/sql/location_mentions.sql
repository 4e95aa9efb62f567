-- uses: address_candidates
SELECT source_origin, lat8::DOUBLE AS latitude, lon8::DOUBLE AS longitude, address
FROM address_candidates
