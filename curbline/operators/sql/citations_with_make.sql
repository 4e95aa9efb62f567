-- uses: fact_citation, dim_vehicle
SELECT vehicle_key, ticket_number, make FROM fact_citation JOIN dim_vehicle USING (vehicle_key)
