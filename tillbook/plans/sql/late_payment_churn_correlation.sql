SELECT count(*) AS customers, avg(late_payments) AS mean_late_payments, avg(churned) AS churn_rate,
    if(count(DISTINCT late_payments) > 1 AND count(DISTINCT churned) > 1,
        corr(late_payments, churned), NULL) AS correlation
FROM customers
