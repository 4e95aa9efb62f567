-- uses: typed_occupancy
SELECT raw_eventtime AS eventtime, count(*) AS row_count, o.eventtime AS parsed
FROM typed_occupancy o
GROUP BY ALL
