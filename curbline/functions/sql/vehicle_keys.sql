-- uses: keyed_citations
SELECT
    rp_state_plate, plate_expiry_date, make, body_style_desc, color_desc,
    count(*) AS row_count,
    vehicle_key
FROM keyed_citations
GROUP BY ALL
