-- uses: typed_citations
SELECT issue_date::DATE AS citation_date, count(ticket_number) AS daily_ticket_volume
FROM typed_citations
GROUP BY ALL
ORDER BY 1 NULLS LAST
