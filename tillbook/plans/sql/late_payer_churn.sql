SELECT if(c.late_payments >= 5, '5_or_more', 'under_5') AS payer_group, count(*) AS customers,
    sum(churned)::BIGINT AS churned_customers, sum(c.late_payments)::BIGINT AS late_payments,
    avg(churned) AS churn_rate
FROM customers c GROUP BY 1
