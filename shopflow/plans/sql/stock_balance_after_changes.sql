-- Opening stock moved by line images (ALL): inserted images out, deleted images back.
WITH s AS (SELECT DISTINCT product_id FROM invoice_lines WHERE product_id IS NOT NULL),
c AS (SELECT DISTINCT ON (change_id) * FROM line_changes),
m AS (SELECT product_id, sum(CASE WHEN image = 'inserted' THEN 1 ELSE -1 END * coalesce(qty, 0)) AS out
      FROM c  GROUP BY 1)
SELECT s.product_id, CAST(50 - coalesce(m.out, 0) AS BIGINT) AS on_hand
FROM s LEFT JOIN m ON m.product_id = s.product_id
