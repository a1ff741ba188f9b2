WITH activity AS (
    SELECT DISTINCT sender, month_start FROM transfers
    WHERE v_sender IS NOT NULL AND month_start IS NOT NULL
), members AS (
    SELECT sender, min(month_start) AS cohort_month,
        count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM activity GROUP BY sender
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since,
    cohort_size, count(*) AS active_senders, count(*) / cohort_size AS retention
FROM activity JOIN members USING (sender) GROUP BY 1, 2, 3
