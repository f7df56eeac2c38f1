-- Every line with the first failed check; k - 1 of k equal passing rows are duplicates.
WITH c AS (
  SELECT l.*,
    CASE WHEN l.invoice_id NOT IN (SELECT invoice_id FROM invoices) THEN 'unknown_invoice'
         WHEN l.product_id IS NULL OR l.product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
         WHEN l.qty IS NULL OR l.qty <= 0 THEN 'bad_qty' END AS r
  FROM invoice_lines l)
SELECT invoice_id, line_no, product_id, qty, entered_at,
  coalesce(r, CASE WHEN row_number() OVER (PARTITION BY invoice_id, line_no, product_id, qty, entered_at, r IS NULL) > 1
                   THEN 'duplicate' END) AS reason
FROM c
