-- uses: typed_citations, plate_expiries
SELECT
    rp_state_plate,
    year(issue_day)::INTEGER AS year,
    count(*) AS cases,
    count(*) FILTER (months > 0) AS expired_cases,
    expired_cases / cases AS expired_share,
    avg(months) FILTER (months > 0) AS mean_months_expired
FROM (
    SELECT DISTINCT
        ticket_number,
        rp_state_plate,
        issue_date::DATE AS issue_day,
        date_diff('month', expiry_month, issue_day) AS months
    FROM typed_citations
    JOIN plate_expiries USING (plate_expiry_date)
)
WHERE ticket_number IS NOT NULL AND rp_state_plate IS NOT NULL AND issue_day IS NOT NULL
GROUP BY 1, 2
