SELECT file_id, row_no, drop_date, drop_hour, bill_id, customer_id, month, amount_due, amount_paid,
    v_payment_date AS payment_date, amount_paid >= amount_due AS fully_paid, debt,
    v_month AS due_date, late_days, fine, amount_due + fine AS total_amount
FROM accepted_bills
