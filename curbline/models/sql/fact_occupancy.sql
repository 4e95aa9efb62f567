-- uses: sensor_events
SELECT
    md5(spaceid || chr(31) || eventtime) AS occupancy_key,
    spaceid AS meter_key,
    eventtime::DATE AS date_key,
    strftime(eventtime, '%H:%M:%S') AS time_of_day_key
FROM sensor_events
