-- uses: fact_citation, dim_location
SELECT location_key, ticket_number, address_number_street
FROM fact_citation
LEFT JOIN dim_location USING (location_key)
