WITH windows AS (
    SELECT sender AS customer_id, month_end, count(*) AS transaction_count,
        sum(transaction_amount)::BIGINT AS amount,
        (month_end - max(v_transaction_date))::INT AS days_inactive
    FROM (SELECT last_day(DATE '2024-03-01' + to_months(n::INT)) AS month_end FROM range(13) m(n))
    JOIN transfers ON v_transaction_date BETWEEN month_end - 90 AND month_end
    WHERE ok GROUP BY 1, 2
)
SELECT *,
    (SELECT count(*) FROM tickets t WHERE ok AND t.customer_id = w.customer_id
        AND v_complaint_date BETWEEN month_end - 90 AND month_end) AS tickets,
    (NOT EXISTS (FROM transfers WHERE ok AND sender = w.customer_id
        AND v_transaction_date BETWEEN month_end + 1 AND month_end + 90))::INT AS churned_next
FROM windows w
