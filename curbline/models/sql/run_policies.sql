-- Each space's policy in each run that has it.
SELECT *
FROM parking_inventory_policies
WHERE spaceid IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY spaceid, run_id
    ORDER BY blockface, metertype, ratetype, raterange, timelimit, latlng
)
