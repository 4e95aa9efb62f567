-- uses: fact_citation, current_policies
SELECT
    blockface,
    strftime(date_key, '%a') AS day_of_week,
    time_of_day_key[1:2]::INTEGER AS hour,
    count(DISTINCT date_key) AS cited_days,
    any_value(such_days) AS observed_days,
    cited_days / observed_days AS enforcement_share
FROM (
    SELECT *, count(DISTINCT date_key) OVER (PARTITION BY isodow(date_key)) AS such_days
    FROM fact_citation
    WHERE date_key <= (SELECT max(try_strptime(run_id, '%Y%m%d_%H%M%S')) FROM parking_citations)
)
JOIN current_policies ON spaceid = meter_key
WHERE blockface IS NOT NULL AND date_key IS NOT NULL AND time_of_day_key IS NOT NULL
GROUP BY 1, 2, 3
