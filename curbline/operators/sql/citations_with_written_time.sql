SELECT ticket_number, issue_time FROM parking_citations WHERE regexp_matches(issue_time, '[^ ]')
