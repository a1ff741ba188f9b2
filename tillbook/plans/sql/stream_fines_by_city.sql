SELECT coalesce(c.city, 'Unknown') AS city, v_month AS due_date, count(*) AS bills,
    sum(fine) AS fines, sum(debt) AS debt
FROM bills b LEFT JOIN customers c USING (customer_id) WHERE b.ok GROUP BY 1, 2
