-- uses: typed_citations
SELECT
    raw.loc_lat AS loc_lat,
    raw.loc_long AS loc_long,
    count(*) AS row_count,
    c.loc_lat AS latitude,
    c.loc_long AS longitude
FROM typed_citations c
GROUP BY ALL
