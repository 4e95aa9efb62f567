-- uses: typed_citations, written_times
-- Typed citations with the keys that are derived from them.
SELECT
    c.*,
    issue_date::DATE AS date_key,
    time_of_day AS time_of_day_key,
    md5(code || chr(31) || description) AS violation_key,
    if(lat8 <> 0 AND lon8 <> 0, md5(lat8 || chr(31) || lon8), 'UNKNOWN_LOCATION') AS location_key,
    md5(array_to_string(
        [
            coalesce(part, chr(30))
            FOR part IN [rp_state_plate, plate_expiry_date, make, body_style_desc, color_desc]
        ],
        chr(31)
    )) AS vehicle_key
FROM typed_citations c
LEFT JOIN written_times USING (issue_time)
