-- uses: typed_occupancy
SELECT strftime(eventtime, '%H:%M:%S') AS time_of_day, count(*) AS row_count
FROM typed_occupancy
GROUP BY ALL
