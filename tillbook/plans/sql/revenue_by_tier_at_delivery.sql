WITH tiers AS (
    SELECT customer_id, customer_tier, drop_date::VARCHAR || drop_hour AS moment FROM profiles
    WHERE v_customer_id IS NOT NULL AND v_customer_tier IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, drop_date, drop_hour ORDER BY file_id DESC, row_no DESC) = 1
), fees AS (
    SELECT *, drop_date::VARCHAR || drop_hour AS moment FROM transfers
    WHERE v_sender IS NOT NULL AND cost IS NOT NULL
)
SELECT drop_date, coalesce(tiers.customer_tier, 'Unknown') AS customer_tier,
    count(*) AS transaction_count, sum(cost) AS revenue
FROM fees ASOF LEFT JOIN tiers ON sender = customer_id AND fees.moment >= tiers.moment
GROUP BY 1, 2
