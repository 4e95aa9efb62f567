-- uses: keyed_citations
SELECT vehicle_key, rp_state_plate, plate_expiry_date, make, body_style_desc, color_desc
FROM keyed_citations
WHERE rp_state_plate IS NOT NULL AND plate_expiry_date IS NOT NULL
GROUP BY ALL
