FROM (
    SELECT file_id, row_no,
        CASE WHEN customer_id LIKE '%00' THEN 'not_reserved'
            WHEN v_customer_id IS NULL THEN 'regex' END AS customer_id,
        CASE WHEN v_loan_type IS NULL THEN 'enum' END AS loan_type,
        CASE WHEN coalesce(amount_utilized, 0) = 0 THEN 'is_set'
            WHEN amount_utilized < 0 THEN 'is_positive' END AS amount_utilized,
        CASE WHEN v_utilization_date > drop_date THEN 'not_after_drop'
            WHEN v_utilization_date IS NULL THEN 'check_date' END AS utilization_date,
        CASE WHEN coalesce(loan_reason, '') = '' THEN 'is_set' END AS loan_reason
    FROM loans
) UNPIVOT (
    rule FOR field IN (customer_id, loan_type, amount_utilized, utilization_date, loan_reason)
)
