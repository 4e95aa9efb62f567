-- uses: readings
SELECT spaceid, eventtime AS started_at, epoch(next_time - eventtime) AS seconds
FROM readings
WHERE occupancystate = 'OCCUPIED' AND next_time <= eventtime + INTERVAL 24 HOUR
