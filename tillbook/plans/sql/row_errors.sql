SELECT dataset, file_id, row_no, field,
    if(kind = 'amount' AND value LIKE '%nan', 'NaN', value) AS value, message
FROM checked_values WHERE NOT valid
