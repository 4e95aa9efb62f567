-- uses: typed_occupancy
SELECT spaceid, eventtime, occupancystate FROM typed_occupancy
