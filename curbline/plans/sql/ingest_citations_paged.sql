-- uses: extracted_records
SELECT
    unnest(json_transform(record, '{
        "ticket_number": "TEXT", "issue_date": "TEXT", "issue_time": "TEXT", "meter_id": "TEXT",
        "marked_time": "TEXT", "rp_state_plate": "TEXT", "plate_expiry_date": "TEXT",
        "make": "TEXT", "body_style": "TEXT", "color": "TEXT", "location": "TEXT", "route": "TEXT",
        "agency": "TEXT", "violation_code": "TEXT", "violation_description": "TEXT",
        "fine_amount": "TEXT", "agency_desc": "TEXT", "color_desc": "TEXT",
        "body_style_desc": "TEXT", "loc_lat": "TEXT", "loc_long": "TEXT", "geocodelocation": "TEXT"
    }')),
    '20230316_060000' AS run_id
FROM extracted_records
WHERE dataset = 'parking_citations'
