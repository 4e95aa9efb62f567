-- uses: issue_days, dim_date
SELECT date_key, row_count, day_of_week, month_name
FROM issue_days
LEFT JOIN dim_date USING (date_key)
