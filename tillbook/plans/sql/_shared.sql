-- Common table expressions that every statement in this folder may use. Each dataset gains
-- v_<field>: the typed value where it is valid, else NULL; and ok: whether the whole row is valid.
calendar_texts AS (
    SELECT account_open_date AS text FROM raw_customer_profiles
    UNION SELECT complaint_date FROM raw_support_tickets
    UNION SELECT payment_date FROM raw_credit_cards_billing
    UNION SELECT month || '-1' FROM raw_credit_cards_billing
    UNION SELECT transaction_date FROM raw_transactions
    UNION SELECT utilization_date FROM raw_loans
),
dates AS (
    SELECT text, try_strptime(text, '%Y-%m-%d')::DATE AS day
    FROM calendar_texts
    WHERE regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND text NOT LIKE '0000%'
),
profiles AS (
    SELECT *, v_customer_id IS NOT NULL AND v_gender IS NOT NULL AND v_age IS NOT NULL
        AND v_account_open_date IS NOT NULL AND v_product_type IS NOT NULL
        AND v_customer_tier IS NOT NULL AS ok
    FROM (
        SELECT r.*,
            if(regexp_full_match(customer_id, 'CUST[0-9]{6}'), customer_id, NULL) AS v_customer_id,
            if(gender IN ('Male', 'Female'), gender, NULL) AS v_gender,
            if(age BETWEEN 18 AND 80, age, NULL) AS v_age,
            d.day AS v_account_open_date,
            if(product_type IN ('CreditCard', 'Savings', 'PremiumAccount'), product_type, NULL)
                AS v_product_type,
            if(customer_tier IN ('Gold', 'Platinum', 'Silver'), customer_tier, NULL)
                AS v_customer_tier,
            floor((drop_date - d.day) / 365.25::DOUBLE)::INT AS tenure
        FROM raw_customer_profiles r LEFT JOIN dates d ON d.text = account_open_date
    )
),
tickets AS (
    SELECT *, v_ticket_id IS NOT NULL AND v_customer_id IS NOT NULL AND v_severity IS NOT NULL
        AND v_complaint_category IS NOT NULL AND v_complaint_date IS NOT NULL AS ok
    FROM (
        SELECT r.*,
            if(regexp_full_match(ticket_id, 'TICKET[0-9]{6}'), ticket_id, NULL) AS v_ticket_id,
            if(regexp_full_match(customer_id, 'CUST[0-9]{6}'), customer_id, NULL) AS v_customer_id,
            if(complaint_category IN (
                'Unauthorized Transaction', 'Delayed Refund', 'Card Not Working',
                'Loan Application Rejected', 'Account Locked', 'Incorrect Charges',
                'Mobile App Issues', 'Poor Customer Service', 'ATM Withdrawal Failed',
                'KYC Verification Delay'
            ), complaint_category, NULL) AS v_complaint_category,
            d.day AS v_complaint_date,
            if(severity BETWEEN 0 AND 10, severity, NULL) AS v_severity,
            (drop_date - d.day)::INT AS age
        FROM raw_support_tickets r LEFT JOIN dates d ON d.text = complaint_date
    )
),
bills AS (
    SELECT *, v_bill_id IS NOT NULL AND v_customer_id IS NOT NULL AND late_days IS NOT NULL
        AND v_amount_due IS NOT NULL AND v_amount_paid IS NOT NULL AS ok,
        if(late_days > 0, 5.15::DOUBLE * late_days, 0) AS fine
    FROM (
        SELECT r.*,
            if(regexp_full_match(bill_id, 'BILL[0-9]{7}'), bill_id, NULL) AS v_bill_id,
            if(regexp_full_match(customer_id, 'CUST[0-9]{6}'), customer_id, NULL) AS v_customer_id,
            m.day AS v_month,
            if(amount_due >= 0 AND NOT isnan(amount_due), amount_due, NULL) AS v_amount_due,
            if(amount_paid >= 0 AND NOT isnan(amount_paid), amount_paid, NULL) AS v_amount_paid,
            p.day AS v_payment_date,
            (p.day - m.day)::INT AS late_days,
            if(amount_due > amount_paid, amount_due - amount_paid, 0) AS debt
        FROM raw_credit_cards_billing r
        LEFT JOIN dates m ON m.text = month || '-1'
        LEFT JOIN dates p ON p.text = payment_date
    )
),
transfers AS (
    SELECT *, v_sender IS NOT NULL AND v_receiver IS NOT NULL
        AND v_transaction_amount IS NOT NULL AND v_transaction_date IS NOT NULL AS ok
    FROM (
        SELECT r.*,
            if(regexp_full_match(sender, 'CUST[0-9]{6}'), sender, NULL) AS v_sender,
            if(regexp_full_match(receiver, 'CUST[0-9]{6}'), receiver, NULL) AS v_receiver,
            if(transaction_amount >= 0, transaction_amount, NULL) AS v_transaction_amount,
            d.day AS v_transaction_date,
            date_trunc('month', d.day)::DATE AS month_start,
            if(transaction_amount >= 0, 0.5 + 0.001::DOUBLE * transaction_amount, NULL) AS cost
        FROM raw_transactions r LEFT JOIN dates d ON d.text = transaction_date
    )
),
loans AS (
    SELECT *, v_customer_id IS NOT NULL AND v_loan_type IS NOT NULL
        AND v_amount_utilized IS NOT NULL AND v_utilization_date IS NOT NULL AS ok
    FROM (
        SELECT r.*,
            if(regexp_full_match(customer_id, 'CUST[0-9]{6}'), customer_id, NULL) AS v_customer_id,
            if(loan_type IN (
                'Personal Loan', 'Auto Loan', 'Home Loan', 'Credit Card Loan', 'Education Loan',
                'Business Loan', 'Medical Loan', 'Travel Loan', 'Top-Up Loan',
                'Loan Against Deposit'
            ), loan_type, NULL) AS v_loan_type,
            if(amount_utilized >= 0, amount_utilized, NULL) AS v_amount_utilized,
            d.day AS v_utilization_date,
            (drop_date - d.day)::INT AS age,
            0.2::DOUBLE * amount_utilized + 1000 AS total_cost
        FROM raw_loans r LEFT JOIN dates d ON d.text = utilization_date
    )
),
accepted_profiles AS (
    SELECT *, CASE WHEN tenure > 5 THEN 'Loyal' WHEN tenure < 1 THEN 'Newcomer' ELSE 'Normal' END
        AS customer_segment
    FROM profiles QUALIFY bool_and(ok) OVER (PARTITION BY file_id)
),
accepted_tickets AS (FROM tickets QUALIFY bool_and(ok) OVER (PARTITION BY file_id)),
accepted_bills AS (FROM bills QUALIFY bool_and(ok) OVER (PARTITION BY file_id)),
accepted_transfers AS (FROM transfers QUALIFY bool_and(ok) OVER (PARTITION BY file_id)),
accepted_loans AS (FROM loans QUALIFY bool_and(ok) OVER (PARTITION BY file_id)),
-- Each row of each dataset with its checked values as (field, text, is valid, kind of rule).
delivered_rows AS (
    SELECT 'customer_profiles' AS dataset, file_id, row_no, drop_date, drop_hour, ok, [
        ('customer_id', customer_id, v_customer_id IS NOT NULL, 'CUST{i:06d}'),
        ('gender', gender, v_gender IS NOT NULL, 'choice'),
        ('age', age::VARCHAR, v_age IS NOT NULL, 'range(18, 81)'),
        ('account_open_date', account_open_date, v_account_open_date IS NOT NULL, 'date'),
        ('product_type', product_type, v_product_type IS NOT NULL, 'choice'),
        ('customer_tier', customer_tier, v_customer_tier IS NOT NULL, 'choice')
    ] AS checks FROM profiles
    UNION ALL SELECT 'support_tickets', file_id, row_no, drop_date, drop_hour, ok, [
        ('ticket_id', ticket_id, v_ticket_id IS NOT NULL, 'TICKET{i:06d}'),
        ('customer_id', customer_id, v_customer_id IS NOT NULL, 'CUST{i:06d}'),
        ('complaint_category', complaint_category, v_complaint_category IS NOT NULL, 'choice'),
        ('complaint_date', complaint_date, v_complaint_date IS NOT NULL, 'date'),
        ('severity', severity::VARCHAR, v_severity IS NOT NULL, 'range(0, 11)')
    ] FROM tickets
    UNION ALL SELECT 'credit_cards_billing', file_id, row_no, drop_date, drop_hour, ok, [
        ('bill_id', bill_id, v_bill_id IS NOT NULL, 'BILL{i:07d}'),
        ('customer_id', customer_id, v_customer_id IS NOT NULL, 'CUST{i:06d}'),
        ('month', month, v_month IS NOT NULL, 'date'),
        ('amount_due', amount_due::VARCHAR, v_amount_due IS NOT NULL, 'amount'),
        ('amount_paid', amount_paid::VARCHAR, v_amount_paid IS NOT NULL, 'amount'),
        ('payment_date', payment_date, v_payment_date IS NOT NULL, 'date')
    ] FROM bills
    UNION ALL SELECT 'transactions', file_id, row_no, drop_date, drop_hour, ok, [
        ('sender', sender, v_sender IS NOT NULL, 'CUST{i:06d}'),
        ('receiver', receiver, v_receiver IS NOT NULL, 'CUST{i:06d}'),
        ('transaction_amount', transaction_amount::VARCHAR, cost IS NOT NULL, 'amount'),
        ('transaction_date', transaction_date, v_transaction_date IS NOT NULL, 'date')
    ] FROM transfers
    UNION ALL SELECT 'loans', file_id, row_no, drop_date, drop_hour, ok, [
        ('customer_id', customer_id, v_customer_id IS NOT NULL, 'CUST{i:06d}'),
        ('loan_type', loan_type, v_loan_type IS NOT NULL, 'choice'),
        ('amount_utilized', amount_utilized::VARCHAR, v_amount_utilized IS NOT NULL, 'amount'),
        ('utilization_date', utilization_date, v_utilization_date IS NOT NULL, 'date')
    ] FROM loans
),
checked_values AS (
    SELECT dataset, file_id, row_no, drop_date, place, c[1] AS field, c[2] AS value, c[3] AS valid,
        c[4] AS kind,
        CASE
            WHEN c[4] = 'amount' THEN 'is a negative number'
            WHEN c[4] = 'choice' OR c[4] LIKE 'range%' THEN 'is an invalid ' || c[4]
            WHEN c[2] IS NULL THEN 'is missing'
            WHEN c[4] = 'date' THEN 'is an invalid date'
            ELSE 'has an invalid format (' || c[4] || ')'
        END AS message
    FROM (SELECT *, unnest(checks) AS c, generate_subscripts(checks, 1) place FROM delivered_rows)
),
-- Each valid customer's last profile, with their activity as of 2025-06-30.
customers AS (
    SELECT p.*, last_sent, (DATE '2025-06-30' - last_sent)::INT AS days_inactive,
        if(last_sent >= DATE '2025-04-01', 0, 1) AS churned,
        (SELECT count(*) FROM bills b WHERE b.customer_id = p.customer_id AND late_days > 0)
            AS late_payments
    FROM (
        FROM profiles WHERE v_customer_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY (drop_date, drop_hour, file_id, row_no) DESC) = 1
    ) p
    LEFT JOIN (SELECT sender, max(v_transaction_date) AS last_sent FROM transfers GROUP BY 1) t
        ON t.sender = p.customer_id
),
landed_data AS (
    SELECT *, row_number() OVER (PARTITION BY folder, dataset ORDER BY modified_at, file_path) = 1
        AS is_first
    FROM (
        SELECT *, regexp_replace(file_path, '/[^/]*$', '') AS folder,
            lower(regexp_replace(split_part(file_path, '/', -1), '\.[^.]+$', '')) AS dataset,
            try_strptime(split_part(file_path, '/', -3), '%Y-%m-%d')::DATE AS drop_date,
            split_part(file_path, '/', -2) AS drop_hour
        FROM incoming_files
        WHERE regexp_matches(file_path, '(^|/)\d{4}-\d\d-\d\d/\d\d/[^/]+$')
    )
    WHERE year(drop_date) > 0 AND drop_hour <= '23' AND dataset IN (
        'customer_profiles', 'support_tickets', 'credit_cards_billing', 'transactions', 'loans')
),
-- The alphabet as each cipher key shifts it.
alphabets AS (
    SELECT key::INT AS key, abc || upper(abc) AS plain,
        substr(abc || abc, key + 1, 26) || upper(substr(abc || abc, key + 1, 26)) AS shifted
    FROM (SELECT unnest(range(26)) AS key, 'abcdefghijklmnopqrstuvwxyz' AS abc)
),
-- Each archived reason without a key, deciphered and scored under every key.
key_trials AS (
    WITH trials AS (
        SELECT file_id, row_no, key, translate(loan_reason, shifted, plain) AS plain_reason
        FROM (SELECT *, unnest(range(26))::INT AS key FROM archived_loans WHERE cipher_key IS NULL)
        JOIN alphabets USING (key)
    ), hits AS (
        SELECT file_id, row_no, key, count(*) AS score
        FROM (SELECT file_id, row_no, key, unnest(string_split(plain_reason, ' ')) AS t FROM trials)
        WHERE lower(t) IN (SELECT word FROM english_words WHERE regexp_matches(word, '[A-Za-z]'))
        GROUP BY ALL
    )
    SELECT trials.*, coalesce(score, 0) AS score
    FROM trials LEFT JOIN hits USING (file_id, row_no, key)
)
