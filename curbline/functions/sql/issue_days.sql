-- uses: typed_citations
SELECT issue_date::DATE AS date_key, count(*) AS row_count FROM typed_citations GROUP BY ALL
