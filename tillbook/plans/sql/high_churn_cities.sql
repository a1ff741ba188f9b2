SELECT city, sum(churned)::BIGINT AS churned_customers, count(*) AS total_customers,
    avg(churned) AS churn_rate
FROM customers WHERE city IS NOT NULL GROUP BY city HAVING 5 * sum(churned) > count(*)
