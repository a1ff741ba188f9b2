WITH month_ends AS (
    SELECT last_day(DATE '2024-01-01' + to_months(n::INT)) AS month_end,
        last_day(DATE '2023-12-01' + to_months(n::INT)) AS previous_end
    FROM range(18) months(n)
), silences AS (
    SELECT month_end, month_end - max(v_transaction_date) AS now,
        previous_end - max(v_transaction_date) FILTER (v_transaction_date <= previous_end)
            AS earlier
    FROM month_ends LEFT JOIN transfers ON v_sender IS NOT NULL AND v_transaction_date <= month_end
    GROUP BY month_end, previous_end, sender
)
SELECT month_end, count(*) FILTER (now <= 90) AS active, count(*) FILTER (now > 90) AS churned,
    count(*) FILTER (now > 90 AND earlier <= 90) AS newly_churned,
    count(*) FILTER (now <= 90 AND earlier > 90) AS returned
FROM silences GROUP BY month_end
