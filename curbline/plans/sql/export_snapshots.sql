-- uses: export_fields
SELECT
    fields[1] AS spaceid,
    CASE WHEN regexp_full_match(fields[2], '\d{4} \w{3} \d\d \d\d:\d\d:\d\d \w\w')
        THEN strftime(try_strptime(fields[2], '%Y %b %d %I:%M:%S %p'), '%Y-%m-%dT%H:%M:%S.000')
    END AS eventtime,
    fields[3] AS occupancystate,
    run_id
FROM export_fields
WHERE len(fields) <= 3
