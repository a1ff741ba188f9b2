SELECT dataset, drop_date, drop_hour, count(DISTINCT file_id) AS files, count(*) AS row_count
FROM (FROM delivered_rows QUALIFY bool_and(ok) OVER (PARTITION BY dataset, file_id))
GROUP BY ALL
