SELECT sender, max(v_transaction_date) AS last_transaction_date, count(*) AS transaction_count,
    (DATE '2025-06-30' - last_transaction_date > 90)::INT AS churned
FROM transfers WHERE v_sender IS NOT NULL AND v_transaction_date IS NOT NULL GROUP BY sender
