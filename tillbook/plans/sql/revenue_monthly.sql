SELECT month_start, coalesce(fees, 0) AS transfer_revenue, coalesce(fines, 0) AS fine_revenue,
    transfer_revenue + fine_revenue AS total_revenue
FROM (
    SELECT month_start, sum(cost) AS fees FROM transfers
    WHERE month_start IS NOT NULL AND cost IS NOT NULL GROUP BY 1
) FULL JOIN (
    SELECT v_month AS month_start, sum(fine) AS fines FROM bills
    WHERE late_days IS NOT NULL GROUP BY 1
) USING (month_start)
