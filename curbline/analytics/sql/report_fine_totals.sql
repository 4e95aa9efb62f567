-- uses: typed_citations
SELECT
    code,
    count(ticket_number) AS citations,
    count(fine_amount) AS fined_rows,
    sum(fine_amount)::DECIMAL(20, 2) AS total_fines,
    avg(fine_amount) AS average_fine
FROM typed_citations
GROUP BY code
ORDER BY total_fines DESC NULLS LAST, code
