SELECT coalesce(category, 'No Complaint') AS complaint_category, count(*) AS customers,
    sum(churned)::BIGINT AS churned_customers, avg(churned) AS churn_rate
FROM customers LEFT JOIN (
    SELECT DISTINCT customer_id, v_complaint_category AS category
    FROM tickets WHERE v_complaint_category IS NOT NULL
) USING (customer_id)
GROUP BY 1
