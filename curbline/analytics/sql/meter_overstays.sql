-- uses: stays, run_policies, time_limits
SELECT
    s.spaceid,
    count(*) AS stays,
    count(*) FILTER (seconds > limit_minutes * 60.0) AS overstays,
    sum(greatest(seconds - limit_minutes * 60.0, 0)) AS excess_seconds
FROM stays s
ASOF JOIN run_policies p
    ON s.spaceid = p.spaceid AND strftime(started_at, '%Y%m%d_%H%M%S') >= run_id
JOIN time_limits USING (timelimit)
WHERE limit_minutes IS NOT NULL
GROUP BY ALL
