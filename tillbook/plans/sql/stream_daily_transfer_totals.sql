SELECT v_transaction_date AS transaction_date, count(*) AS transaction_count,
    sum(transaction_amount)::BIGINT AS amount, sum(cost) AS cost,
    count(*) FILTER (drop_date - v_transaction_date > 1) AS late_count
FROM transfers WHERE v_transaction_amount IS NOT NULL AND v_transaction_date IS NOT NULL GROUP BY 1
