WITH per_drop AS (
    FROM profiles WHERE ok
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, drop_date, drop_hour ORDER BY file_id DESC, row_no DESC) = 1
), starts AS (
    FROM per_drop
    WINDOW w AS (PARTITION BY customer_id ORDER BY drop_date, drop_hour)
    QUALIFY row_number() OVER w = 1 OR city IS DISTINCT FROM lag(city) OVER w
        OR product_type <> lag(product_type) OVER w OR customer_tier <> lag(customer_tier) OVER w
)
SELECT customer_id, (row_number() OVER v)::INT AS version, city, product_type, customer_tier,
    drop_date AS start_date, drop_hour AS start_hour,
    lead(drop_date) OVER v AS end_date, lead(drop_hour) OVER v AS end_hour
FROM starts
WINDOW v AS (PARTITION BY customer_id ORDER BY drop_date, drop_hour)
