-- uses: space_mentions
SELECT spaceid FROM space_mentions UNION SELECT meter_id FROM parking_citations
