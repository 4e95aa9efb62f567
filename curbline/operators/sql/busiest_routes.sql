-- uses: citations_per_route
SELECT * FROM citations_per_route
ORDER BY citations DESC, route NULLS LAST
LIMIT 10
