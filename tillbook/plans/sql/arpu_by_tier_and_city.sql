SELECT dimension, label, count(*) AS customers, sum(earned) AS revenue, avg(earned) AS arpu
FROM (
    SELECT unnest(['tier', 'city']) AS dimension, unnest([customer_tier, city]) AS label,
        coalesce((SELECT sum(cost) FROM transfers WHERE sender = c.customer_id), 0)
        + coalesce((SELECT sum(fine) FROM bills b WHERE b.customer_id = c.customer_id), 0) AS earned
    FROM customers c
)
WHERE label IS NOT NULL GROUP BY ALL
