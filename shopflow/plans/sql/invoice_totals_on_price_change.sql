-- Invoices holding a re-priced product revalued at the new prices; others unchanged.
WITH latest AS (
  SELECT product_id, new_price FROM price_changes WHERE new_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1),
price AS (SELECT p.product_id, coalesce(l.new_price, p.price) AS price, l.product_id IS NOT NULL AS changed
          FROM products p LEFT JOIN latest l ON l.product_id = p.product_id),
hit AS (SELECT DISTINCT l.invoice_id FROM invoice_lines l JOIN price ON price.product_id = l.product_id WHERE price.changed),
val AS (SELECT l.invoice_id, sum(coalesce(l.qty * price.price, 0)) AS v FROM invoice_lines l
        LEFT JOIN price ON price.product_id = l.product_id
        WHERE l.invoice_id IN (SELECT invoice_id FROM hit) GROUP BY 1)
SELECT i.invoice_id, i.invoice_date, i.customer_id, i.employee_id,
  CAST(CASE WHEN val.invoice_id IS NOT NULL THEN val.v ELSE i.total END AS DECIMAL(38,2)) AS total
FROM invoices i LEFT JOIN val ON val.invoice_id = i.invoice_id
