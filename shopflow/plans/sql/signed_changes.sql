-- The change feed as signed rows: new images +1, old images -1.
SELECT DISTINCT ON (change_id) change_id, stmt_id, op, invoice_id, line_no, product_id, qty,
  CASE WHEN image = 'inserted' THEN 1 ELSE -1 END AS sign, changed_at
FROM line_changes
