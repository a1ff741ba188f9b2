WITH flagged AS (
    SELECT drop_date, city, NOT EXISTS (
        FROM transfers t WHERE t.drop_date = p.drop_date AND t.sender = p.customer_id
            AND t.drop_date - t.v_transaction_date <= 90
    ) AS churned
    FROM raw_customer_profiles p
    WHERE city IS NOT NULL AND drop_date IN (SELECT drop_date FROM raw_transactions)
), cities AS (
    SELECT drop_date, city, count(*) FILTER (churned) AS churned_customers,
        count(*) AS total_customers, churned_customers / total_customers AS churn_rate
    FROM flagged GROUP BY 1, 2
)
SELECT drop_date,
    (row_number() OVER (PARTITION BY drop_date ORDER BY churn_rate DESC, city))::INT AS city_rank,
    city, churned_customers, total_customers, churn_rate
FROM cities QUALIFY city_rank <= 10
