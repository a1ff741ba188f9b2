SELECT dataset, file_id, unnest(['rows_read', 'invalid_rows', 'rows_saved']) AS metric,
    unnest([count(*), count(*) FILTER (NOT ok), if(bool_and(ok), count(*), 0)])::DOUBLE AS value
FROM delivered_rows GROUP BY dataset, file_id
UNION ALL
SELECT 'customer_profiles', file_id,
    unnest(['tenure_min', 'tenure_max', 'loyal', 'newcomer', 'normal']),
    unnest([min(tenure), max(tenure), count(*) FILTER (tenure > 5), count(*) FILTER (tenure < 1),
        count(*) FILTER (tenure BETWEEN 1 AND 5)])
FROM accepted_profiles GROUP BY file_id
UNION ALL
SELECT 'support_tickets', file_id, unnest(['age_min', 'age_max']), unnest([min(age), max(age)])
FROM accepted_tickets GROUP BY file_id
UNION ALL
SELECT 'credit_cards_billing', file_id, unnest(['fully_paid_pct', 'debt_sum', 'fine_sum']),
    unnest([avg(if(amount_paid >= amount_due, 100, 0)), sum(debt), sum(fine)])
FROM accepted_bills GROUP BY file_id
UNION ALL
SELECT 'transactions', file_id, unnest(['cost_sum', 'total_amount_sum']),
    unnest([sum(cost), sum(transaction_amount + cost)])
FROM accepted_transfers GROUP BY file_id
UNION ALL
SELECT 'loans', file_id, unnest(['age_min', 'age_max', 'total_cost_sum']),
    unnest([min(age), max(age), sum(total_cost)])
FROM accepted_loans GROUP BY file_id
