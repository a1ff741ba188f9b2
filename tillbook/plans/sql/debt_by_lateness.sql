SELECT v_month AS due_date,
    CASE WHEN late_days > 90 THEN '91+' WHEN late_days > 30 THEN '31-90'
        WHEN late_days > 7 THEN '8-30' WHEN late_days > 0 THEN '1-7' ELSE 'on_time' END AS lateness,
    count(*) AS bills, count(*) FILTER (amount_paid < amount_due) AS underpaid_bills,
    sum(debt) AS debt, sum(fine) AS fines
FROM bills WHERE ok GROUP BY 1, 2
