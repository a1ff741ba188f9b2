SELECT loan_type, quarter_start, count(*) AS loans, count(DISTINCT customer_id) AS borrowers,
    sum(amount_utilized)::BIGINT AS amount, sum(total_cost) AS total_cost, max(age) AS max_age
FROM (SELECT *, date_trunc('quarter', v_utilization_date)::DATE quarter_start FROM loans WHERE ok)
GROUP BY ROLLUP (loan_type, quarter_start) HAVING count(*) > 0
