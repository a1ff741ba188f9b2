SELECT city, sum(churned)::BIGINT AS churned_customers, count(*) AS total_customers,
    sum(churned) / count(*) AS churn_rate
FROM customers WHERE city IS NOT NULL GROUP BY city ORDER BY churn_rate DESC, city LIMIT 10
