-- uses: current_policies
SELECT spaceid, blockface, metertype, ratetype, raterange, timelimit, latlng FROM current_policies
