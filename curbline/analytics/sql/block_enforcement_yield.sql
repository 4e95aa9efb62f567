-- uses: current_policies
WITH cited AS (
    SELECT blockface, count(DISTINCT spaceid) AS spaces, count(DISTINCT ticket_number) AS tickets
    FROM current_policies
    LEFT JOIN parking_citations ON meter_id = spaceid
    GROUP BY ALL
),
polled AS (
    SELECT
        blockface,
        count(occupancystate) AS polls,
        avg((occupancystate = 'OCCUPIED')::INTEGER) AS occupied_share
    FROM current_policies
    LEFT JOIN (
        SELECT DISTINCT spaceid, run_id, occupancystate
        FROM meter_occupancy
        WHERE occupancystate IN ('OCCUPIED', 'VACANT')
    ) USING (spaceid)
    GROUP BY ALL
)
SELECT cited.*, tickets / spaces AS tickets_per_space, polls, occupied_share
FROM cited
JOIN polled ON cited.blockface IS NOT DISTINCT FROM polled.blockface
