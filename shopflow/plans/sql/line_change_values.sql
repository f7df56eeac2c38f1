-- Each line change at the last price set at or before it, else the catalogue price.
WITH c AS (SELECT DISTINCT ON (change_id) * FROM line_changes),
p AS (SELECT product_id, changed_at, arg_max(new_price, change_id) AS new_price
      FROM price_changes WHERE new_price IS NOT NULL GROUP BY 1, 2),
v AS (SELECT c.*, CASE WHEN d.product_id IS NOT NULL THEN coalesce(p.new_price, d.price) END AS price
      FROM c ASOF LEFT JOIN p ON p.product_id = c.product_id AND p.changed_at <= c.changed_at
      LEFT JOIN products d ON d.product_id = c.product_id)
SELECT change_id, invoice_id, product_id, changed_at, price,
       CAST(CASE WHEN image = 'inserted' THEN 1 ELSE -1 END * qty * price AS DECIMAL(38,2)) AS value
FROM v
