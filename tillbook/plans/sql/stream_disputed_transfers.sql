SELECT k.file_id AS ticket_file_id, k.row_no AS ticket_row_no, t.file_id AS transaction_file_id,
    t.row_no AS transaction_row_no, customer_id, transaction_amount,
    (v_complaint_date - v_transaction_date)::INT AS days_before
FROM tickets k JOIN transfers t ON sender = customer_id
WHERE k.ok AND t.ok AND complaint_category = 'Unauthorized Transaction'
    AND days_before BETWEEN 0 AND 7
