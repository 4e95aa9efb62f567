-- uses: typed_occupancy
SELECT spaceid, eventtime, occupancystate, run_id
FROM typed_occupancy
WHERE spaceid IS NOT NULL AND eventtime IS NOT NULL
