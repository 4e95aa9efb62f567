-- uses: current_policies, time_limits
WITH amounts AS (
    SELECT
        spaceid,
        mention LIKE '%/DAY' AS is_daily,
        try_cast(trim(mention, '$/DAY') AS DECIMAL(10, 2)) AS amount
    FROM current_policies,
        unnest(regexp_extract_all(upper(raterange), '\$\d+(\.\d+)?(/DAY)?')) AS found (mention)
    UNION ALL
    SELECT spaceid, false, 0 FROM current_policies WHERE upper(trim(raterange, ' ')) = 'FREE'
)
SELECT
    spaceid,
    (min(amount) FILTER (NOT is_daily))::DECIMAL(10, 2) AS min_rate,
    (max(amount) FILTER (NOT is_daily))::DECIMAL(10, 2) AS max_rate,
    (max(amount) FILTER (is_daily))::DECIMAL(10, 2) AS day_cap,
    limit_minutes
FROM current_policies
LEFT JOIN amounts USING (spaceid)
LEFT JOIN time_limits USING (timelimit)
GROUP BY ALL
