-- uses: sensor_events
WITH per_event AS (
    SELECT
        spaceid,
        eventtime,
        bool_or(coalesce(occupancystate NOT IN ('VACANT', 'OCCUPIED'), true)) AS is_unknown,
        count(DISTINCT [occupancystate]) > 1 AS is_conflicting,
        min(run_id) > min(min(run_id)) OVER (PARTITION BY spaceid ORDER BY eventtime DESC)
            AS is_late
    FROM sensor_events
    GROUP BY spaceid, eventtime
)
SELECT
    spaceid,
    count(*) AS events,
    max(eventtime) AS last_event,
    count(*) FILTER (is_unknown) AS unknown_events,
    count(*) FILTER (is_conflicting) AS conflicting_events,
    count(*) FILTER (is_late) AS late_events,
    last_event + INTERVAL 48 HOUR < max(last_event) OVER () AS is_silent
FROM per_event
GROUP BY spaceid
