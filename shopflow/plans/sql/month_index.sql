-- Months with invoices numbered in descending order of their 'MM-yyyy' text.
WITH m AS (SELECT DISTINCT strftime(invoice_date, '%m-%Y') AS month FROM invoices)
SELECT CAST(row_number() OVER (ORDER BY month DESC) AS INTEGER) AS month_id, month FROM m
