-- uses: located_inventory
SELECT latlng, count(*) AS row_count, latitude, longitude FROM located_inventory GROUP BY ALL
