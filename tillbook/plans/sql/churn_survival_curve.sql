WITH lives AS (
    SELECT customer_tier, max(v_transaction_date) < DATE '2025-04-01' AS has_left,
        if(has_left, max(v_transaction_date), DATE '2025-06-30') - min(v_transaction_date) AS lasted
    FROM customers JOIN transfers ON sender = customer_id
    WHERE v_customer_tier IS NOT NULL AND v_transaction_date <= DATE '2025-06-30'
    GROUP BY customer_id, customer_tier
), steps AS (
    SELECT customer_tier, lasted::INT AS duration_days,
        (SELECT count(*) FROM lives o
            WHERE o.customer_tier = l.customer_tier AND o.lasted >= l.lasted) AS at_risk,
        count(*) AS leavers
    FROM lives l WHERE has_left GROUP BY customer_tier, lasted
)
SELECT *, product(1 - leavers / at_risk) OVER (PARTITION BY customer_tier ORDER BY duration_days)
    AS survival
FROM steps
