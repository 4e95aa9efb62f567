-- uses: typed_citations
SELECT ticket_number, loc_lat, loc_long FROM typed_citations WHERE loc_lat <> 0 AND loc_long <> 0
