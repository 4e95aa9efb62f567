-- Raw sensor rows with their typed time, still with run_id.
SELECT
    spaceid,
    CASE WHEN regexp_full_match(
        o.eventtime, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)? *'
    ) AND trim(o.eventtime, ' ') NOT LIKE '0000%'
        THEN try_cast(trim(o.eventtime, ' ') AS TIMESTAMP) END AS eventtime,
    occupancystate,
    run_id,
    o.eventtime AS raw_eventtime
FROM meter_occupancy o
