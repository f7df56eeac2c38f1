-- New in a customer's first buying year, Existing in every later one.
WITH y AS (SELECT DISTINCT customer_id, strftime(invoice_date, '%Y') AS year FROM invoices)
SELECT customer_id, year,
  CASE WHEN year = min(year) OVER (PARTITION BY customer_id) THEN 'New' ELSE 'Existing' END AS flag
FROM y
