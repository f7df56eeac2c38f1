-- Stored revenue by year and month with year subtotals and a grand total.
SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month, sum(total) AS revenue
FROM invoices GROUP BY ROLLUP (1, 2)
