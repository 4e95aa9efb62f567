-- uses: event_clock_times
SELECT *, hour(time_of_day::TIME)::INTEGER AS hour, minute(time_of_day::TIME)::INTEGER AS minute
FROM event_clock_times
