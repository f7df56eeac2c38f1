-- Invoices with their original five columns.
SELECT invoice_id, invoice_date, customer_id, employee_id, total FROM invoices
