-- uses: typed_citations
SELECT ticket_number, issue_date FROM typed_citations WHERE year(issue_date) >= 2021
