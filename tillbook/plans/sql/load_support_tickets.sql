SELECT file_id, row_no, drop_date, drop_hour, ticket_id, customer_id, complaint_category,
    complaint_date, severity, age
FROM accepted_tickets
