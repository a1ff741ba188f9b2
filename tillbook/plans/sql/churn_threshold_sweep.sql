SELECT *, churned_customers / nullif(customers, 0) AS churn_rate
FROM (
    SELECT threshold_days, (SELECT count(*) FROM customers) AS customers,
        (SELECT count(*) FROM customers WHERE last_sent IS NULL) AS never_active,
        (SELECT count(*) FROM customers WHERE last_sent IS NULL OR days_inactive > threshold_days)
            AS churned_customers
    FROM (SELECT unnest([30, 60, 90, 120, 180, 365]) AS threshold_days)
)
