-- Catalogue products that appear on no invoice line.
SELECT product_id, product_name FROM products p
WHERE NOT EXISTS (SELECT 1 FROM invoice_lines l WHERE l.product_id = p.product_id)
