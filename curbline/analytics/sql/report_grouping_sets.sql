-- uses: typed_citations
SELECT
    CASE grouping(agency, code) WHEN 1 THEN 'agency' WHEN 2 THEN 'violation' ELSE 'total' END
        AS level,
    agency AS agency_key,
    code,
    count(ticket_number) AS citations,
    sum(fine_amount)::DECIMAL(20, 2) AS total_fines
FROM typed_citations
GROUP BY GROUPING SETS ((agency), (code), ())
