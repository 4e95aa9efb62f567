-- uses: gold_row_counts, sensor_events
SELECT
    table_name,
    table_name LIKE 'fact%' AS rebuilt,
    row_count AS rows_before,
    CASE table_name
        WHEN 'fact_citation' THEN (
            SELECT count(*) FROM parking_citations
            WHERE run_id = (SELECT max(run_id) FROM parking_citations)
        )
        WHEN 'fact_occupancy' THEN (
            SELECT count(*) FROM sensor_events
            WHERE run_id = (SELECT max(run_id) FROM meter_occupancy)
        )
        ELSE row_count
    END AS rows_after
FROM gold_row_counts
