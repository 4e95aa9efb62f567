-- uses: run_policies
WITH compared AS (
    SELECT
        *,
        [blockface, metertype, ratetype, raterange, timelimit, latlng] AS policy,
        policy IS DISTINCT FROM lag(policy) OVER (PARTITION BY spaceid ORDER BY run_id) AS changed
    FROM run_policies
),
versioned AS (
    SELECT *, sum(changed::INTEGER) OVER (PARTITION BY spaceid ORDER BY run_id)::INTEGER AS version
    FROM compared
),
periods AS (
    SELECT
        spaceid, version, blockface, metertype, ratetype, raterange, timelimit, latlng,
        min(run_id) AS valid_from,
        max(run_id) AS last_seen
    FROM versioned
    GROUP BY ALL
)
SELECT
    * EXCLUDE (last_seen),
    lead(valid_from) OVER (PARTITION BY spaceid ORDER BY version) AS valid_to,
    last_seen
FROM periods
