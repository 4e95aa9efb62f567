-- uses: typed_citations
SELECT * EXCLUDE (run_id, lat8, lon8, code, description, raw) FROM typed_citations
