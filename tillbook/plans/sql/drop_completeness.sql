SELECT folder, drop_date, drop_hour, len(present)::INT AS datasets_present,
    coalesce(array_to_string([
        name FOR name IN [
            'credit_cards_billing', 'customer_profiles', 'loans', 'support_tickets', 'transactions'
        ] IF NOT list_contains(present, name)
    ], ','), '') AS missing_datasets,
    late_datasets, extra_files
FROM (
    SELECT folder, drop_date, drop_hour, list(DISTINCT dataset) AS present,
        (count(*) FILTER (
            is_first AND epoch(modified_at) >= epoch(drop_date) + 3600 * (drop_hour::INT + 1)
        ))::INT AS late_datasets,
        count(*) FILTER (NOT is_first) AS extra_files
    FROM landed_data GROUP BY 1, 2, 3
)
