-- Product codes on the most lines of each sales day, ties kept.
WITH c AS (SELECT i.invoice_date AS day, l.product_id, count(l.product_id) AS n
           FROM invoice_lines l JOIN invoices i ON i.invoice_id = l.invoice_id GROUP BY 1, 2)
SELECT day, product_id FROM c
QUALIFY n = max(n) OVER (PARTITION BY day)
