-- Stored revenue per year, one column per quarter.
SELECT CAST(year(invoice_date) AS INTEGER) AS year,
  sum(total) FILTER (WHERE quarter(invoice_date) = 1) AS q1,
  sum(total) FILTER (WHERE quarter(invoice_date) = 2) AS q2,
  sum(total) FILTER (WHERE quarter(invoice_date) = 3) AS q3,
  sum(total) FILTER (WHERE quarter(invoice_date) = 4) AS q4
FROM invoices GROUP BY 1
