-- uses: typed_citations, located_inventory
SELECT *
FROM (
    SELECT 'citation' AS source_origin, lat8, lon8, location AS address, run_id FROM typed_citations
    UNION ALL SELECT 'policy', lat8, lon8, blockface, run_id FROM located_inventory
)
WHERE lat8 <> 0 AND lon8 <> 0
