-- uses: typed_citations
SELECT
    CASE grouping(year, month, day)
        WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END AS level,
    year::INTEGER AS year,
    month::INTEGER AS month,
    day::INTEGER AS day,
    count(ticket_number) AS citations,
    sum(fine_amount)::DECIMAL(20, 2) AS total_fines
FROM (
    SELECT *, year(issue_date) AS year, month(issue_date) AS month, day(issue_date) AS day
    FROM typed_citations
)
GROUP BY ROLLUP (year, month, day)
