SELECT grouping(city, customer_tier, product_type)::INT AS level, city, customer_tier, product_type,
    count(*) AS customers, sum(churned)::BIGINT AS churned_customers, avg(churned) AS churn_rate
FROM customers GROUP BY CUBE (city, customer_tier, product_type) HAVING count(*) > 0
