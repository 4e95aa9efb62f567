-- uses: typed_citations
SELECT
    first_run AS run_id,
    count(*) AS new_tickets,
    count(*) FILTER (lag > 30) AS late_tickets,
    avg(lag) FILTER (lag >= 0) AS mean_lag_days,
    (max(lag) FILTER (lag >= 0))::INTEGER AS max_lag_days
FROM (
    SELECT
        min(run_id) AS first_run,
        try_strptime(first_run, '%Y%m%d_%H%M%S')::DATE - min(issue_date)::DATE AS lag
    FROM typed_citations
    WHERE ticket_number IS NOT NULL
    GROUP BY ticket_number
)
GROUP BY first_run
