WITH late AS (
    SELECT DISTINCT customer_id, v_month AS due FROM bills
    WHERE v_customer_id IS NOT NULL AND late_days > 0
), runs AS (
    SELECT *, max(if(follows, NULL, due)) OVER (PARTITION BY customer_id ORDER BY due) AS began
    FROM (
        SELECT *, lag(due) OVER (PARTITION BY customer_id ORDER BY due) + INTERVAL 1 MONTH = due
            AS follows
        FROM late
    )
)
SELECT customer_id, (count(*) OVER (PARTITION BY customer_id))::INT AS late_months,
    (date_diff('month', began, due) + 1)::INT AS longest_streak, began AS streak_start
FROM runs
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY longest_streak DESC, began DESC) = 1
