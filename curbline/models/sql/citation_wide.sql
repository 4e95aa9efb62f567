-- uses: fact_citation, dim_date, dim_time_of_day, dim_agency, dim_violation
-- uses: dim_location, dim_meter, dim_vehicle
SELECT
    ticket_number, fine_amount, date_key, time_of_day_key, agency_key, meter_key, day_of_week, hour,
    a.description AS agency_description,
    v.code AS violation_code,
    v.description AS violation_description,
    address_number_street, latitude, longitude, meter_type, rate_range, time_limit,
    rp_state_plate, make, body_style_desc, color_desc
FROM fact_citation
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_time_of_day USING (time_of_day_key)
LEFT JOIN (SELECT DISTINCT ON (agency_key) * FROM dim_agency ORDER BY ALL) a USING (agency_key)
LEFT JOIN dim_violation v USING (violation_key)
LEFT JOIN dim_location USING (location_key)
LEFT JOIN (SELECT DISTINCT ON (meter_key) * FROM dim_meter ORDER BY ALL) USING (meter_key)
LEFT JOIN dim_vehicle USING (vehicle_key)
