-- uses: typed_citations
-- Each padded issue_time with its digits and the time of day that they show, if any.
SELECT
    issue_time,
    count(*) AS row_count,
    lpad(regexp_replace(issue_time, '[^0-9]', '', 'g'), 4, '0') AS hhmm,
    hhmm[1:2]::INTEGER AS hour,
    hhmm[3:4]::INTEGER AS minute,
    CASE WHEN hour < 24 AND minute < 60 THEN printf('%02d:%02d:00', hour, minute) END AS time_of_day
FROM typed_citations
GROUP BY issue_time
