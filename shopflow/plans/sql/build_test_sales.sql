-- Sales facts keyed by 'invoice-line' from distinct lines; keys held by several rows are dropped.
WITH d AS (SELECT DISTINCT * FROM invoice_lines WHERE product_id IS NOT NULL),
k AS (SELECT *, CAST(invoice_id AS VARCHAR) || '-' || CAST(line_no AS VARCHAR) AS sales_id FROM d),
u AS (SELECT * FROM k QUALIFY count(*) OVER (PARTITION BY sales_id) = 1)
SELECT u.sales_id, CAST(u.invoice_id AS VARCHAR) AS order_id, u.product_id,
  CAST(trunc(p.price) AS BIGINT) AS price_per_unit, u.qty * CAST(trunc(p.price) AS BIGINT) AS total_price
FROM u LEFT JOIN products p ON p.product_id = u.product_id
