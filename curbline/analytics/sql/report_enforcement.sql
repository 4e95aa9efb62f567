-- uses: typed_citations
SELECT
    row_number() OVER (ORDER BY count(DISTINCT issue_date::DATE) DESC, meter_id)::INTEGER
        AS position,
    meter_id AS meter_key,
    count(DISTINCT issue_date::DATE) AS cited_days,
    any_value(all_days) AS observed_days,
    cited_days / observed_days AS enforcement_share
FROM (SELECT *, count(DISTINCT issue_date::DATE) OVER () AS all_days FROM typed_citations)
WHERE issue_date IS NOT NULL AND meter_id IN (SELECT spaceid FROM parking_inventory_policies)
GROUP BY meter_id
ORDER BY position
LIMIT 100
