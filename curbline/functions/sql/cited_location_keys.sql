-- uses: keyed_citations
SELECT loc_lat, loc_long, count(*) AS row_count, location_key FROM keyed_citations GROUP BY ALL
