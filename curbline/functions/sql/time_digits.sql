-- uses: written_times
SELECT issue_time, row_count, hhmm FROM written_times
