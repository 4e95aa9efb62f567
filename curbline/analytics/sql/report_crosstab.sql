-- uses: fact_citation
SELECT
    time_of_day_key[1:2]::INTEGER AS hour,
    count(ticket_number) FILTER (isodow(date_key) = 1) AS mon,
    count(ticket_number) FILTER (isodow(date_key) = 2) AS tue,
    count(ticket_number) FILTER (isodow(date_key) = 3) AS wed,
    count(ticket_number) FILTER (isodow(date_key) = 4) AS thu,
    count(ticket_number) FILTER (isodow(date_key) = 5) AS fri,
    count(ticket_number) FILTER (isodow(date_key) = 6) AS sat,
    count(ticket_number) FILTER (isodow(date_key) = 7) AS sun
FROM fact_citation
WHERE time_of_day_key IS NOT NULL AND date_key IS NOT NULL
GROUP BY ALL
