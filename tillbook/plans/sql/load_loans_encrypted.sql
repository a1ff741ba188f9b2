SELECT file_id, row_no, drop_date, drop_hour, customer_id, loan_type, amount_utilized,
    utilization_date, translate(loan_reason, plain, shifted) AS loan_reason, age, total_cost
FROM (SELECT *, 30 % 26 AS key FROM accepted_loans) JOIN alphabets USING (key)
