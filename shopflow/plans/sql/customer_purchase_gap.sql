-- Days between each customer's two latest invoice dates.
WITH r AS (SELECT customer_id, invoice_date,
             row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date DESC) AS rn
           FROM invoices WHERE customer_id IS NOT NULL)
SELECT customer_id,
  CAST(max(invoice_date) FILTER (WHERE rn = 1) - max(invoice_date) FILTER (WHERE rn = 2) AS INTEGER) AS days_elapsed
FROM r GROUP BY 1
