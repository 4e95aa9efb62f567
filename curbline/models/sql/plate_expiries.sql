-- Each valid plate expiry and the first day of its month.
SELECT DISTINCT plate_expiry_date, try_strptime(plate_expiry_date, '%Y%m')::DATE AS expiry_month
FROM parking_citations
WHERE regexp_full_match(plate_expiry_date, '\d{4}(0[1-9]|1[0-2])') AND plate_expiry_date > '0001'
