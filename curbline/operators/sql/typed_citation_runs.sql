-- uses: typed_citations
SELECT * EXCLUDE (lat8, lon8, code, description, raw) FROM typed_citations
