SELECT * FROM parking_citations
