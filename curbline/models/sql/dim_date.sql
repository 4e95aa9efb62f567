-- uses: typed_citations, typed_occupancy, plate_expiries
SELECT
    date_key,
    day(date_key)::INTEGER AS day,
    month(date_key)::INTEGER AS month,
    year(date_key)::INTEGER AS year,
    strftime(date_key, '%a') AS day_of_week,
    strftime(date_key, '%b') AS month_name
FROM (
    SELECT issue_date::DATE AS date_key FROM typed_citations
    UNION SELECT eventtime::DATE FROM typed_occupancy
    UNION SELECT expiry_month FROM plate_expiries
)
WHERE date_key IS NOT NULL
