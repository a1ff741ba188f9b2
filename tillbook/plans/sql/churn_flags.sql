SELECT customer_id, city, last_sent AS last_transaction_date, days_inactive, churned FROM customers
