-- uses: inventory_records
SELECT row_number() OVER (ORDER BY row_id) - 1 AS "index", spaceid, raterange FROM inventory_records
