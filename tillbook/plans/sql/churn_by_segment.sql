SELECT CASE WHEN years_open IS NULL THEN 'Unknown' WHEN years_open > 5 THEN 'Loyal'
        WHEN years_open < 1 THEN 'Newcomer' ELSE 'Normal' END AS customer_segment,
    count(*) AS customers, sum(churned)::BIGINT AS churned_customers, avg(churned) AS churn_rate,
    avg(churned) / nullif((SELECT avg(churned) FROM customers), 0) AS ratio_to_overall
FROM (
    SELECT *, floor((DATE '2025-06-30' - v_account_open_date) / 365.25) AS years_open FROM customers
)
GROUP BY 1
