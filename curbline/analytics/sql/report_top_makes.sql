SELECT make AS vehicle_manufacturer, count(ticket_number) AS total_citations
FROM parking_citations
WHERE rp_state_plate IS NOT NULL AND plate_expiry_date IS NOT NULL
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 10
