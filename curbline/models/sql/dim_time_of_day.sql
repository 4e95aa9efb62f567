-- uses: written_times, typed_occupancy
SELECT
    time_of_day_key,
    time_of_day_key[1:2]::INTEGER AS hour,
    time_of_day_key[4:5]::INTEGER AS minute
FROM (
    SELECT time_of_day AS time_of_day_key FROM written_times WHERE issue_time <> '    '
    UNION SELECT strftime(eventtime, '%H:%M:%S') FROM typed_occupancy
)
WHERE time_of_day_key IS NOT NULL
