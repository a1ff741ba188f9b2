SELECT file_id, row_no, drop_date, drop_hour, customer_id, loan_type, amount_utilized,
    utilization_date, loan_reason, age, total_cost
FROM accepted_loans
