-- uses: silver_occupancy
SELECT spaceid, eventtime, occupancystate FROM silver_occupancy
