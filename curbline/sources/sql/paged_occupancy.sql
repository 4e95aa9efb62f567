-- uses: feed_records
SELECT
    position,
    record ->> 'spaceid' AS spaceid,
    record ->> 'eventtime' AS eventtime,
    record ->> 'occupancystate' AS occupancystate
FROM feed_records
WHERE dataset = 'meter_occupancy'
