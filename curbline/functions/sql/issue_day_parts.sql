-- uses: issue_days, dim_date
SELECT date_key, row_count, day, month, year FROM issue_days LEFT JOIN dim_date USING (date_key)
