-- 50 units of every product code found on a line.
SELECT DISTINCT product_id, CAST(50 AS BIGINT) AS on_hand FROM invoice_lines WHERE product_id IS NOT NULL
