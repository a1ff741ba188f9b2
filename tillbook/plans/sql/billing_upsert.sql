SELECT bill_id, customer_id, v_month AS due_date, amount_due, amount_paid,
    v_payment_date AS payment_date, count(*) OVER bill AS deliveries, debt, fine
FROM accepted_bills
WINDOW bill AS (PARTITION BY bill_id, customer_id, v_month)
QUALIFY row_number() OVER (bill ORDER BY (drop_date, drop_hour, file_id, row_no) DESC) = 1
