WITH flagged AS (
    SELECT city, v_age, if(last_sent >= DATE '2025-05-01', 0, 1) AS gone FROM customers
), sections AS (
    SELECT 'age_group' AS section, ['18-29', '30-39', '40-49', '50-59', '60+'][band] AS label,
        band AS sort_order, count(*) AS total, sum(gone) AS lost
    FROM (SELECT *, least(greatest(v_age // 10 - 1, 1), 5) AS band FROM flagged WHERE v_age > 0)
    GROUP BY band
    UNION ALL
    SELECT 'city', city, row_number() OVER (ORDER BY sum(gone) / count(*) DESC, city) AS place,
        count(*), sum(gone)
    FROM flagged WHERE city IS NOT NULL GROUP BY city QUALIFY place <= 5
)
SELECT section, label, sort_order::INT AS sort_order, total AS customers,
    lost::BIGINT AS churned_customers, ((10000 * lost // total + 5) // 10) / 10 AS churn_pct,
    60 AS threshold_days
FROM sections
