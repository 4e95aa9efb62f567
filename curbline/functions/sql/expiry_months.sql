-- uses: plate_expiries
SELECT plate_expiry_date, count(*) AS row_count, expiry_month
FROM parking_citations
LEFT JOIN plate_expiries USING (plate_expiry_date)
GROUP BY ALL
