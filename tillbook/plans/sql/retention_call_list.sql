SELECT city,
    (row_number() OVER (PARTITION BY city ORDER BY amount_sent DESC, customer_id))::INT
        AS call_rank,
    customer_id, name, days_inactive, amount_sent
FROM (
    SELECT *, coalesce((
        SELECT sum(v_transaction_amount) FROM transfers
        WHERE sender = customer_id AND v_transaction_date IS NOT NULL
    ), 0)::BIGINT AS amount_sent
    FROM customers WHERE days_inactive BETWEEN 31 AND 90 AND city IS NOT NULL
)
QUALIFY call_rank <= 10
