-- uses: keyed_citations
SELECT
    ticket_number, fine_amount, date_key, agency AS agency_key, meter_id AS meter_key,
    time_of_day_key, violation_key, location_key, vehicle_key
FROM keyed_citations
