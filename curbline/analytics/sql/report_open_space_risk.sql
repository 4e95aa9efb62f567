-- uses: report_open_spaces, typed_citations
SELECT
    *,
    coalesce(
        (SELECT count(DISTINCT issue_date::DATE) FROM typed_citations WHERE meter_id = spaceid)
            / (SELECT nullif(count(DISTINCT issue_date::DATE), 0) FROM typed_citations),
        0
    ) AS enforcement_share
FROM report_open_spaces
