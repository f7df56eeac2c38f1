-- Newest usable stock level of every product.
SELECT product_id, on_hand, changed_at, entry_id
FROM (SELECT DISTINCT * FROM stock_log WHERE product_id IS NOT NULL AND on_hand IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, entry_id DESC) = 1
