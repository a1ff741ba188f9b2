WITH daily AS (
    SELECT sender, v_transaction_date AS day, count(*) AS sent,
        day - lag(day) OVER (PARTITION BY sender ORDER BY day) AS gap
    FROM transfers WHERE v_sender IS NOT NULL AND v_transaction_date IS NOT NULL GROUP BY 1, 2
)
SELECT sender, min(day) AS first_date, max(day) AS last_date, sum(sent)::BIGINT AS transaction_count
FROM (
    SELECT *, count(*) FILTER (gap > 90) OVER (PARTITION BY sender ORDER BY day) AS spell FROM daily
)
GROUP BY sender, spell
