-- uses: silver_citations
SELECT
    * EXCLUDE (geocodelocation),
    try_cast(geocodelocation AS JSON) ->> '$.type' AS geo_type,
    try_cast(try_cast(geocodelocation AS JSON) ->> '$.coordinates[0]' AS DOUBLE) AS geo_longitude,
    try_cast(try_cast(geocodelocation AS JSON) ->> '$.coordinates[1]' AS DOUBLE) AS geo_latitude
FROM silver_citations
