-- The catalogue with each product's latest non-null price change.
WITH latest AS (
  SELECT product_id, new_price, changed_at FROM price_changes WHERE new_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT p.product_id, p.product_name, CASE WHEN l.product_id IS NULL THEN p.price ELSE l.new_price END AS price,
       p.origin, l.changed_at AS price_changed_at
FROM products p LEFT JOIN latest l ON l.product_id = p.product_id
