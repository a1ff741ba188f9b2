SELECT dataset, file_id, drop_date, drop_hour, count(*) AS row_count,
    count(*) FILTER (NOT ok) AS invalid_rows, min(row_no) FILTER (NOT ok) AS first_invalid_row,
    bool_and(ok) AS accepted
FROM delivered_rows GROUP BY ALL
