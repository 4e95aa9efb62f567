-- uses: typed_citations
SELECT agency AS agency_key, agency_desc AS description
FROM typed_citations
GROUP BY ALL
HAVING agency IS NOT NULL
