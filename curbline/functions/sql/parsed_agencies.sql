-- uses: typed_citations
SELECT raw.agency AS agency, count(*) AS row_count, c.agency AS parsed
FROM typed_citations c
GROUP BY ALL
