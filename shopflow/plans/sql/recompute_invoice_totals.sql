-- Every invoice's value from its lines at list price.
SELECT i.invoice_id,
  CAST(coalesce((SELECT sum(coalesce(l.qty * p.price, 0)) FROM invoice_lines l
                 LEFT JOIN products p ON p.product_id = l.product_id
                 WHERE l.invoice_id = i.invoice_id), 0) AS DECIMAL(38,2)) AS line_total
FROM invoices i
