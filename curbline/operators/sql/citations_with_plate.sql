SELECT ticket_number, rp_state_plate, plate_expiry_date
FROM parking_citations
WHERE rp_state_plate IS NOT NULL AND plate_expiry_date IS NOT NULL
