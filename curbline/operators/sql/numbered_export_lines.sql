SELECT row_number() OVER (ORDER BY line_id) - 1 AS "index", * FROM occupancy_export
