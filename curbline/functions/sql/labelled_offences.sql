-- uses: typed_citations
SELECT violation_code, violation_description, count(*) AS row_count, code, description
FROM typed_citations
GROUP BY ALL
