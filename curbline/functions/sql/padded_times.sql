SELECT issue_time, count(*) AS row_count, lpad(issue_time, 4, '0') AS padded
FROM parking_citations
GROUP BY ALL
