-- uses: meter_tickets, readings
SELECT
    t.*,
    max(eventtime) AS reading_time,
    first(occupancystate ORDER BY eventtime DESC) AS occupancystate,
    epoch(issued_utc - reading_time) AS age_seconds
FROM meter_tickets t
LEFT JOIN readings
    ON spaceid = meter_id AND eventtime BETWEEN issued_utc - INTERVAL 24 HOUR AND issued_utc
WHERE meter_id IN (SELECT spaceid FROM readings)
GROUP BY ticket_number, meter_id, issued_utc
