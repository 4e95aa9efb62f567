-- uses: feed_records
-- The records that an extract keeps.
SELECT *
FROM feed_records
WHERE dataset <> 'parking_citations' OR TIMESTAMP '2021-01-01' <= try_cast(
    regexp_extract(
        record ->> 'issue_date',
        '^ *(\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?) *$',
        1
    ) AS TIMESTAMP
)
