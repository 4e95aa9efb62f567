-- uses: typed_citations
WITH days AS (
    SELECT day::DATE AS citation_date, count(DISTINCT ticket_number) AS tickets
    FROM generate_series(DATE '2021-01-01', DATE '2023-03-14', INTERVAL 1 DAY) AS calendar (day)
    LEFT JOIN typed_citations ON issue_date::DATE = day::DATE
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN count(*) OVER week = 7 THEN avg(tickets) OVER week END AS mean_7d,
    lag(tickets, 364) OVER (ORDER BY citation_date) AS tickets_year_ago,
    CASE WHEN count(*) OVER weekdays = 8 THEN median(tickets) OVER weekdays END AS usual,
    coalesce(tickets >= 10 AND tickets > 2 * usual, false) AS is_spike
FROM days
WINDOW
    week AS (ORDER BY citation_date ROWS 6 PRECEDING),
    weekdays AS (
        PARTITION BY isodow(citation_date)
        ORDER BY citation_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    )
