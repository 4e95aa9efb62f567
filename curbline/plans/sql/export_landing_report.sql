-- uses: export_fields
SELECT run_id, if(len(fields) <= 3, 'landed', 'rejected') AS outcome, count(*) AS row_count
FROM export_fields
GROUP BY ALL
