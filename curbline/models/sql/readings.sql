-- uses: sensor_events
SELECT
    spaceid,
    eventtime,
    min(occupancystate) AS occupancystate,
    lead(eventtime) OVER (PARTITION BY spaceid ORDER BY eventtime) AS next_time
FROM sensor_events
GROUP BY spaceid, eventtime
