SELECT route, count(ticket_number) AS citations FROM parking_citations GROUP BY route
