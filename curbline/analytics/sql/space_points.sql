-- uses: current_policies
SELECT spaceid, latitude AS north, longitude AS east
FROM current_policies
WHERE latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180
