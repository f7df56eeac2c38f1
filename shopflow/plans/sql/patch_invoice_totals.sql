-- Invoices with the totals of four named invoices overwritten.
SELECT invoice_id, invoice_date, customer_id, employee_id,
  CASE invoice_id WHEN 1200 THEN 1200000 WHEN 1300 THEN 1300000 WHEN 1400 THEN 1400000
                  WHEN 2000 THEN 1500000 ELSE total END::DECIMAL(18,2) AS total
FROM invoices
