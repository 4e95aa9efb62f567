-- uses: written_times
SELECT issue_time, row_count, hhmm, hour, minute FROM written_times
