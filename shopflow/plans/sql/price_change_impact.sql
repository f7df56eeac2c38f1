-- Units and list-price value change per re-priced product.
WITH latest AS (
  SELECT product_id, new_price FROM price_changes WHERE new_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1),
u AS (SELECT product_id, sum(qty) AS units FROM invoice_lines GROUP BY 1)
SELECT p.product_id, p.price AS old_price, l.new_price,
  CAST(coalesce(u.units, 0) AS BIGINT) AS units,
  CAST(coalesce(u.units, 0) * (l.new_price - p.price) AS DECIMAL(38,2)) AS value_change
FROM products p JOIN latest l ON l.product_id = p.product_id LEFT JOIN u ON u.product_id = p.product_id
