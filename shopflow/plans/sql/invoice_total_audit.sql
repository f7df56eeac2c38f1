-- Invoices whose stored total is missing or differs from their lines at list price.
WITH r AS (
  SELECT i.invoice_id, i.total AS stored_total,
    CAST(coalesce((SELECT sum(coalesce(l.qty * p.price, 0)) FROM invoice_lines l
                   LEFT JOIN products p ON p.product_id = l.product_id
                   WHERE l.invoice_id = i.invoice_id), 0) AS DECIMAL(38,2)) AS line_total
  FROM invoices i)
SELECT invoice_id, stored_total, line_total, CAST(line_total - stored_total AS DECIMAL(38,2)) AS difference
FROM r WHERE stored_total IS NULL OR stored_total <> line_total
