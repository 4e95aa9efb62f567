-- uses: typed_citations
SELECT raw.fine_amount AS fine_amount, count(*) AS row_count, c.fine_amount AS parsed
FROM typed_citations c
GROUP BY ALL
