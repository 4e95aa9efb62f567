-- uses: located_inventory
SELECT *
FROM located_inventory
WHERE spaceid IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY spaceid
    ORDER BY run_id DESC, blockface, metertype, ratetype, raterange, timelimit, latlng
)
