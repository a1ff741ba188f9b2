SELECT customer_id, name, gender, age, city, account_open_date, product_type, customer_tier,
    min(drop_date) OVER (PARTITION BY customer_id) AS first_drop_date,
    max(drop_date) OVER (PARTITION BY customer_id) AS last_drop_date
FROM accepted_profiles
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY (drop_date, drop_hour, file_id, row_no) DESC) = 1
