-- Products oversold when every line is deducted from 50 without checks.
SELECT product_id, CAST(50 - sum(coalesce(qty, 0)) AS BIGINT) AS on_hand
FROM invoice_lines WHERE product_id IS NOT NULL GROUP BY 1 HAVING 50 - sum(coalesce(qty, 0)) < 0
