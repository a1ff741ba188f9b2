SELECT customer_segment, count(*) AS customers, sum(churned)::BIGINT AS churned_customers,
    avg(churned) AS churn_rate, sum(earned) AS revenue, avg(earned) AS arpu
FROM (
    SELECT customer_segment,
        (customer_id NOT IN (
            SELECT sender FROM accepted_transfers WHERE v_transaction_date >= DATE '2025-04-01'
        ))::INT AS churned,
        coalesce((SELECT sum(cost) FROM accepted_transfers WHERE sender = p.customer_id), 0)
        + coalesce((SELECT sum(fine) FROM accepted_bills b WHERE b.customer_id = p.customer_id), 0)
            AS earned
    FROM accepted_profiles p
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY (drop_date, drop_hour, file_id, row_no) DESC) = 1
)
GROUP BY ALL
