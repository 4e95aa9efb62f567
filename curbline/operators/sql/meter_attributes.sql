SELECT *
FROM (SELECT spaceid, metertype, ratetype, raterange, timelimit FROM parking_inventory_policies)
    AS meters (meter_key, meter_type, rate_type, rate_range, time_limit)
