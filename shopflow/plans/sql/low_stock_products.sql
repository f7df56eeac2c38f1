-- Products whose stock after their last allocated line is under 10.
WITH ledger AS (WITH RECURSIVE o AS (
  SELECT invoice_id, line_no, product_id, qty, entered_at, coalesce(qty, 0) AS q,
    row_number() OVER (PARTITION BY product_id ORDER BY entered_at, invoice_id, line_no, qty NULLS FIRST) AS rn
  FROM invoice_lines WHERE product_id IS NOT NULL),
walk AS (
  SELECT product_id, CAST(0 AS BIGINT) AS rn, CAST(50 AS BIGINT) AS s, CAST(NULL AS VARCHAR) AS status,
         CAST(0 AS BIGINT) AS shortfall
  FROM (SELECT DISTINCT product_id FROM o)
  UNION ALL
  SELECT o.product_id, o.rn,
    CASE WHEN o.q > w.s THEN w.s ELSE w.s - o.q END,
    CASE WHEN o.q > w.s THEN 'shortage' WHEN w.s - o.q < 10 THEN 'low' ELSE 'ok' END,
    CASE WHEN o.q > w.s THEN o.q - w.s ELSE 0 END
  FROM walk w JOIN o ON o.product_id = w.product_id AND o.rn = w.rn + 1)
SELECT o.invoice_id, o.line_no, o.product_id, o.qty, o.entered_at, w.status, w.shortfall, w.s AS remaining
FROM o JOIN walk w ON w.product_id = o.product_id AND w.rn = o.rn
UNION ALL
SELECT invoice_id, line_no, product_id, qty, entered_at, 'untracked', 0, NULL
FROM invoice_lines WHERE product_id IS NULL),
closing AS (SELECT product_id, remaining AS on_hand FROM ledger WHERE status <> 'untracked'
  QUALIFY row_number() OVER (PARTITION BY product_id
    ORDER BY entered_at DESC, invoice_id DESC, line_no DESC, qty DESC NULLS LAST,
             CASE WHEN qty < 0 THEN -remaining ELSE remaining END) = 1)
SELECT c.product_id, c.on_hand, p.product_name, p.origin
FROM closing c LEFT JOIN products p ON p.product_id = c.product_id WHERE c.on_hand < 10
