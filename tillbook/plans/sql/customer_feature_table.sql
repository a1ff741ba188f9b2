SELECT customer_id, floor((DATE '2025-06-30' - v_account_open_date) / 365.25)::INT AS tenure,
    (DATE '2025-06-30' - latest)::INT AS days_inactive,
    coalesce(recent, 0) AS recent_transactions, coalesce(sent, 0)::BIGINT AS recent_amount,
    coalesce(late, 0) AS late_bills, coalesce(owed, 0) AS debt, coalesce(made, 0) AS tickets,
    max_severity, coalesce(borrowed, 0)::BIGINT AS loan_amount
FROM customers
LEFT JOIN (
    SELECT sender AS customer_id, max(v_transaction_date) AS latest,
        count(*) FILTER (v_transaction_date >= DATE '2025-04-01') AS recent,
        sum(transaction_amount) FILTER (v_transaction_date >= DATE '2025-04-01') AS sent
    FROM transfers WHERE ok GROUP BY 1
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) FILTER (late_days > 0) AS late, sum(debt) AS owed
    FROM bills WHERE ok GROUP BY 1
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS made, max(severity) AS max_severity
    FROM tickets WHERE ok GROUP BY 1
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, sum(amount_utilized) AS borrowed FROM loans WHERE ok GROUP BY 1
) USING (customer_id)
