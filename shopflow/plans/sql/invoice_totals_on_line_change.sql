-- Invoices named by a line change revalued from their lines after the changes.
WITH c AS (SELECT DISTINCT ON (change_id) * FROM line_changes),
touched AS (SELECT DISTINCT invoice_id FROM c),
cnt AS (
  SELECT invoice_id, line_no, product_id, qty, sum(n) AS n FROM (
    SELECT invoice_id, line_no, product_id, qty, 1 AS n FROM invoice_lines
    UNION ALL
    SELECT invoice_id, line_no, product_id, qty, CASE WHEN image = 'inserted' THEN 1 ELSE -1 END FROM c)
  WHERE invoice_id IN (SELECT invoice_id FROM touched)
  GROUP BY ALL),
val AS (
  SELECT t.invoice_id, coalesce(sum(CASE WHEN cnt.n > 0 THEN cnt.n * coalesce(cnt.qty * p.price, 0) END), 0) AS v
  FROM touched t LEFT JOIN cnt ON cnt.invoice_id = t.invoice_id
  LEFT JOIN products p ON p.product_id = cnt.product_id
  GROUP BY 1)
SELECT i.invoice_id, i.invoice_date, i.customer_id, i.employee_id,
  CAST(CASE WHEN val.invoice_id IS NOT NULL THEN val.v ELSE i.total END AS DECIMAL(38,2)) AS total
FROM invoices i LEFT JOIN val ON val.invoice_id = i.invoice_id
