SELECT file_id, row_no, customer_id, translate(loan_reason, shifted, plain) AS plain_reason
FROM archived_loans JOIN alphabets ON key = (cipher_key % 26 + 26) % 26
