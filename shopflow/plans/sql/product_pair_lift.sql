-- Support and lift of product pairs, from distinct invoices.
WITH pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_count,
         count(DISTINCT a.invoice_id) AS invoices
  FROM invoice_lines a JOIN invoice_lines b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id
  GROUP BY 1, 2),
h AS (SELECT product_id, count(DISTINCT invoice_id) AS n FROM invoice_lines GROUP BY 1),
t AS (SELECT count(DISTINCT invoice_id) AS n FROM invoice_lines)
SELECT product_a, product_b, pair_count, invoices, invoices / t.n AS support,
       CAST(invoices AS DOUBLE) * t.n / (CAST(ha.n AS DOUBLE) * hb.n) AS lift
FROM pairs JOIN h ha ON ha.product_id = product_a JOIN h hb ON hb.product_id = product_b CROSS JOIN t
