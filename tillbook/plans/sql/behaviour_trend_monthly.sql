WITH monthly AS (
    SELECT month_start, count(*) AS transaction_count, sum(transaction_amount)::BIGINT AS amount,
        count(DISTINCT sender) AS active_senders
    FROM transfers WHERE v_sender IS NOT NULL AND cost IS NOT NULL AND month_start IS NOT NULL
    GROUP BY 1
)
SELECT m.*, m.transaction_count - p.transaction_count AS count_change,
    m.amount - p.amount AS amount_change, m.active_senders - p.active_senders AS senders_change
FROM monthly m LEFT JOIN monthly p ON p.month_start + INTERVAL 1 MONTH = m.month_start
