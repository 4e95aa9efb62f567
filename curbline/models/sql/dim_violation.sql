-- uses: keyed_citations
SELECT DISTINCT violation_key, code, description FROM keyed_citations
