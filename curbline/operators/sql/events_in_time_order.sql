-- uses: silver_occupancy
SELECT DISTINCT * FROM silver_occupancy
ORDER BY eventtime NULLS LAST, spaceid NULLS LAST, occupancystate NULLS LAST
