SELECT dataset, file_id, (row_no - 1) // 10000 + 1 AS page, count(*) AS invalid_rows,
    string_agg(chr(10) || 'Row (' || row_no || ')' || chr(10) || lines, chr(10) ORDER BY row_no)
        AS report
FROM (
    SELECT dataset, file_id, row_no, string_agg(
        '  - ' || field || ': "' || coalesce(value, 'nan') || '" ' || message || '.',
        chr(10) ORDER BY place) AS lines
    FROM checked_values WHERE NOT valid GROUP BY ALL
)
GROUP BY ALL
