-- uses: readings, current_policies
WITH held AS (
    SELECT
        *,
        least(next_time, eventtime + INTERVAL 24 HOUR) AS until,
        unnest(range(date_trunc('hour', eventtime), until, INTERVAL 1 HOUR)) AS full_hour
    FROM readings
    WHERE next_time IS NOT NULL AND occupancystate IN ('OCCUPIED', 'VACANT')
),
pieces AS (
    SELECT
        *,
        epoch(least(until, full_hour + INTERVAL 1 HOUR) - greatest(eventtime, full_hour)) AS seconds
    FROM held
)
SELECT
    blockface,
    hour(full_hour)::INTEGER AS hour,
    sum(if(occupancystate = 'OCCUPIED', seconds, 0)) AS occupied_seconds,
    sum(if(occupancystate = 'VACANT', seconds, 0)) AS vacant_seconds,
    occupied_seconds / sum(seconds) AS occupancy_rate
FROM pieces
JOIN current_policies USING (spaceid)
WHERE blockface IS NOT NULL
GROUP BY 1, 2
