SELECT file_id, row_no, drop_date, drop_hour, customer_id, name, gender, age, city,
    account_open_date, product_type, customer_tier, tenure, customer_segment
FROM accepted_profiles
