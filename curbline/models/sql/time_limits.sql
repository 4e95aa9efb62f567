-- Each posted time limit in minutes.
SELECT DISTINCT
    timelimit,
    try_cast(regexp_extract(text, '^(\d{1,6})(MIN|HR)$', 1) AS INTEGER) * if(text LIKE '%HR', 60, 1)
        AS limit_minutes
FROM (SELECT timelimit, upper(replace(timelimit, ' ', '')) AS text FROM parking_inventory_policies)
