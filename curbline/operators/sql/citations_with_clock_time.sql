-- uses: typed_citations, written_times
SELECT ticket_number, hhmm
FROM typed_citations
JOIN written_times USING (issue_time)
WHERE time_of_day IS NOT NULL
