-- Runs of successive levels under 10 of each product.
WITH l AS (SELECT product_id, changed_at, arg_max(on_hand, entry_id) AS level FROM stock_log
  WHERE product_id IS NOT NULL AND on_hand IS NOT NULL GROUP BY 1, 2),
n AS (SELECT *, lead(changed_at) OVER w AS until,
  row_number() OVER w - row_number() OVER (PARTITION BY product_id, level < 10 ORDER BY changed_at) AS run
  FROM l WINDOW w AS (PARTITION BY product_id ORDER BY changed_at))
SELECT product_id, min(changed_at) AS started_at, CASE WHEN bool_or(until IS NULL) THEN NULL ELSE max(until) END AS ended_at,
  min(level) AS lowest_on_hand
FROM n WHERE level < 10 GROUP BY product_id, run
