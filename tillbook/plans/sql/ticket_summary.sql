WITH distinct_tickets AS (
    SELECT ticket_id, customer_id, complaint_category, severity, v_complaint_date AS made,
        min(age) AS age
    FROM tickets WHERE ok GROUP BY 1, 2, 3, 4, 5
)
SELECT complaint_category, count(*) AS tickets, count(DISTINCT customer_id) AS customers,
    avg(severity) AS mean_severity, median(age)::DOUBLE AS median_age,
    count(*) FILTER (is_repeat) AS repeat_tickets
FROM (
    SELECT *, EXISTS (
        FROM distinct_tickets o WHERE o.customer_id = t.customer_id
            AND o.complaint_category = t.complaint_category AND t.made - o.made BETWEEN 1 AND 30
    ) AS is_repeat
    FROM distinct_tickets t
)
GROUP BY 1
