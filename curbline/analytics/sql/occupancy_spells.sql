-- uses: readings
WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY spaceid ORDER BY eventtime)
            - row_number() OVER (PARTITION BY spaceid, occupancystate ORDER BY eventtime) AS island
    FROM readings
)
SELECT
    spaceid,
    min(eventtime) AS started_at,
    lead(started_at) OVER (PARTITION BY spaceid ORDER BY started_at) AS ended_at,
    occupancystate,
    epoch(ended_at - started_at) AS seconds,
    count(*) AS readings
FROM islands
GROUP BY spaceid, occupancystate, island
