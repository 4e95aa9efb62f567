-- uses: fact_citation
-- A skipped or repeated local time takes the offset that was in force an hour before it.
SELECT DISTINCT
    ticket_number,
    meter_key AS meter_id,
    if(
        hour(written) < 2,
        timezone('UTC', timezone('America/Denver', written - INTERVAL 1 HOUR)) + INTERVAL 1 HOUR,
        timezone('UTC', timezone('America/Denver', written))
    ) AS issued_utc
FROM (SELECT *, date_key + time_of_day_key::TIME AS written FROM fact_citation)
WHERE ticket_number IS NOT NULL AND meter_key IS NOT NULL AND written IS NOT NULL
