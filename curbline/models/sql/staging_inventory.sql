-- uses: located_inventory
SELECT * EXCLUDE (latlng, run_id, lat8, lon8) FROM located_inventory
