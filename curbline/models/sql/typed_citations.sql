-- Raw citations with their typed values in place, still with run_id.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(
        issue_date, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)? *'
    ) AND trim(issue_date, ' ') NOT LIKE '0000%'
        THEN try_cast(trim(issue_date, ' ') AS TIMESTAMP) END AS issue_date,
    lpad(issue_time, 4, '0') AS issue_time,
    try_cast(regexp_extract(agency, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS agency,
    try_cast(regexp_extract(fine_amount, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(10, 2))
        AS fine_amount,
    try_cast(regexp_extract(loc_lat, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS loc_lat,
    try_cast(regexp_extract(loc_long, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS loc_long
),
    try_cast(regexp_extract(c.loc_lat, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(38, 8)) AS lat8,
    try_cast(regexp_extract(c.loc_long, '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DECIMAL(38, 8)) AS lon8,
    coalesce(nullif(trim(violation_code, ' '), ''), 'UNKNOWN CODE') AS code,
    coalesce(nullif(trim(violation_description, ' '), ''), 'UNKNOWN DESCRIPTION') AS description,
    c AS raw
FROM parking_citations c
