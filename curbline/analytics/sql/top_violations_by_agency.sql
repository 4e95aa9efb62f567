-- uses: typed_citations
WITH counted AS (
    SELECT agency AS agency_key, year, code, count(DISTINCT ticket_number) AS tickets
    FROM (SELECT *, year(issue_date)::INTEGER AS year FROM typed_citations)
    WHERE ticket_number IS NOT NULL AND year IS NOT NULL AND agency IS NOT NULL
    GROUP BY agency, year, ROLLUP (code)
)
SELECT
    agency_key,
    year,
    row_number() OVER (PARTITION BY agency_key, year ORDER BY c.tickets DESC, c.code)::INTEGER
        AS position,
    c.code,
    c.tickets,
    c.tickets / total.tickets AS share
FROM counted c
JOIN counted total USING (agency_key, year)
WHERE c.code IS NOT NULL AND total.code IS NULL
QUALIFY position <= 3
