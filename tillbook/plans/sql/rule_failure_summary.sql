SELECT dataset, drop_date, field, count(*) AS checked,
    count(*) FILTER (value IS NULL) AS null_failures,
    count(value) FILTER (NOT valid) AS other_failures,
    count(DISTINCT file_id) FILTER (NOT valid) AS files_hit
FROM checked_values GROUP BY ALL
