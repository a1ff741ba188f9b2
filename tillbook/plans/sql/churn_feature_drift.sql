WITH month_ends AS (
    SELECT last_day(DATE '2024-09-01' + to_months(n::INT)) AS month_end, n = 0 AS is_baseline
    FROM range(10) m(n)
), figures AS (
    UNPIVOT (
        SELECT sender, month_end, is_baseline, count(*) AS transaction_count,
            sum(transaction_amount)::BIGINT AS amount,
            (month_end - max(v_transaction_date))::BIGINT AS days_inactive
        FROM month_ends JOIN transfers ON v_transaction_date BETWEEN month_end - 90 AND month_end
        WHERE ok GROUP BY 1, 2, 3
    ) ON transaction_count, amount, days_inactive INTO NAME feature VALUE figure
), cuts AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(figure ORDER BY figure) AS sorted FROM figures WHERE is_baseline GROUP BY 1)
), binned AS (
    SELECT feature, month_end, coalesce(len([cut FOR cut IN cuts IF cut < figure]), 0) AS bin, sender
    FROM figures LEFT JOIN cuts USING (feature)
), shares AS (
    SELECT *, if(senders > 0, (n + 0.5::DOUBLE) / (senders + 5), NULL) AS share
    FROM (
        SELECT feature, month_end, is_baseline, bin, count(sender) AS n,
            sum(count(sender)) OVER (PARTITION BY feature, month_end)::BIGINT AS senders
        FROM (FROM month_ends, range(10) b(bin),
            (VALUES ('transaction_count'), ('amount'), ('days_inactive')) f(feature))
        LEFT JOIN binned USING (feature, month_end, bin) GROUP BY 1, 2, 3, 4
    )
)
SELECT feature, later.month_end, later.senders,
    sum((later.share - base.share) * ln(later.share / base.share)) AS psi
FROM shares later JOIN shares base USING (feature, bin)
WHERE base.is_baseline AND NOT later.is_baseline GROUP BY 1, 2, 3
