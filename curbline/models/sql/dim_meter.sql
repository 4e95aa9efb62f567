-- uses: located_inventory
SELECT *
FROM (
    SELECT
        spaceid, metertype, ratetype, raterange, timelimit,
        md5(coalesce(lat8::VARCHAR, chr(30)) || chr(31) || coalesce(lon8::VARCHAR, chr(30)))
    FROM located_inventory
    GROUP BY ALL
) AS meters (meter_key, meter_type, rate_type, rate_range, time_limit, location_key)
WHERE meter_key IS NOT NULL
