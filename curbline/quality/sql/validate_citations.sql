-- uses: typed_citations
SELECT
    run_id,
    ticket_number,
    concat_ws(
        ',',
        if(trim(ticket_number, ' ') <> '', NULL, 'no_ticket'),
        if(issue_date IS NULL, 'bad_date', NULL),
        if(strftime(issue_date, '%Y%m%d') > run_id[1:8], 'future_date', NULL),
        if(
            regexp_full_match(raw.issue_time, '\d{1,4}')
                AND regexp_full_match(issue_time, '([01]\d|2[0-3])[0-5]\d'),
            NULL,
            'bad_time'
        ),
        if(fine_amount >= 0, NULL, 'bad_fine'),
        if(
            loc_lat <> 0 AND loc_long <> 0 AND abs(loc_lat) <= 90 AND abs(loc_long) <= 180,
            NULL,
            'bad_point'
        )
    ) AS reasons
FROM typed_citations
WHERE reasons <> ''
