-- Stored revenue and invoice counts for every subset of (year, employee).
SELECT CAST(GROUPING(year(invoice_date), employee_id) AS INTEGER) AS level,
       CAST(year(invoice_date) AS INTEGER) AS year, employee_id, sum(total) AS revenue, count(*) AS invoices
FROM invoices GROUP BY CUBE (year(invoice_date), employee_id)
