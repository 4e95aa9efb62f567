-- uses: dim_meter
SELECT meter_key, rate_type, rate_range FROM dim_meter
