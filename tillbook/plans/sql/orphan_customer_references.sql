SELECT dataset, field, customer_id, count(*) AS row_count, min(drop_date) AS first_drop_date
FROM (
    SELECT 'support_tickets', 'customer_id', v_customer_id, drop_date FROM tickets
    UNION ALL SELECT 'credit_cards_billing', 'customer_id', v_customer_id, drop_date FROM bills
    UNION ALL SELECT 'loans', 'customer_id', v_customer_id, drop_date FROM loans
    UNION ALL SELECT 'transactions', 'sender', v_sender, drop_date FROM transfers
    UNION ALL SELECT 'transactions', 'receiver', v_receiver, drop_date FROM transfers
) mentions(dataset, field, customer_id, drop_date)
ANTI JOIN raw_customer_profiles USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
