-- uses: paged_occupancy
SELECT row_number() OVER (ORDER BY position) - 1 AS "index", * EXCLUDE (position)
FROM paged_occupancy
