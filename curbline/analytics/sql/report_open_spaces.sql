-- uses: readings, current_policies
SELECT spaceid, eventtime AS vacant_since, blockface, raterange, timelimit, latitude, longitude
FROM readings
JOIN current_policies USING (spaceid)
WHERE next_time IS NULL AND occupancystate = 'VACANT'
