-- uses: written_times
SELECT issue_time, row_count, hhmm, hour, minute, time_of_day FROM written_times
