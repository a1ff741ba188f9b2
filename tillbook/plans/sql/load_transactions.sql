SELECT file_id, row_no, drop_date, drop_hour, sender, receiver, transaction_amount,
    transaction_date, cost, transaction_amount + cost AS total_amount
FROM accepted_transfers
