-- The monthly report over catalogue, lines and invoices after both change feeds.
WITH latest AS (
  SELECT product_id, new_price FROM price_changes WHERE new_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1),
new_products AS (
  SELECT p.product_id, p.product_name, coalesce(l.new_price, p.price) AS price, l.product_id IS NOT NULL AS changed
  FROM products p LEFT JOIN latest l ON l.product_id = p.product_id),
changes AS (SELECT DISTINCT ON (change_id) * FROM line_changes),
counted AS (
  SELECT invoice_id, line_no, product_id, qty, sum(n) AS n FROM (
    SELECT invoice_id, line_no, product_id, qty, 1 AS n FROM invoice_lines
    UNION ALL
    SELECT invoice_id, line_no, product_id, qty, CASE WHEN image = 'inserted' THEN 1 ELSE -1 END FROM changes)
  GROUP BY ALL HAVING sum(n) > 0),
new_lines AS (SELECT invoice_id, product_id, qty, unnest(range(CAST(n AS BIGINT))) AS copy FROM counted),
valued AS (
  SELECT l.invoice_id, sum(coalesce(l.qty * p.price, 0)) AS v, bool_or(coalesce(p.changed, false)) AS hit
  FROM new_lines l LEFT JOIN new_products p ON p.product_id = l.product_id GROUP BY 1),
new_invoices AS (
  SELECT i.invoice_id, i.invoice_date, i.customer_id, i.employee_id,
         CASE WHEN v.hit OR i.invoice_id IN (SELECT invoice_id FROM changes) THEN coalesce(v.v, 0) ELSE i.total END AS total
  FROM invoices i LEFT JOIN valued v ON v.invoice_id = i.invoice_id),
r AS (SELECT strftime(invoice_date, '%m-%Y') AS month, sum(total) AS revenue
FROM new_invoices
GROUP BY 1),
p AS (WITH sold AS (
  SELECT strftime(i.invoice_date, '%m-%Y') AS month, p.product_name,
         sum(l.qty) AS units, sum(l.qty * p.price) AS product_sales
  FROM new_lines l
  JOIN new_invoices i ON i.invoice_id = l.invoice_id
  JOIN new_products p ON p.product_id = l.product_id
  GROUP BY 1, 2
)
SELECT month, product_name, CAST(units AS BIGINT) AS units, CAST(product_sales AS DECIMAL(38,2)) AS product_sales
FROM sold
QUALIFY row_number() OVER (PARTITION BY month ORDER BY units DESC NULLS LAST, product_name) = 1),
c AS (WITH s AS (SELECT * FROM shoppers WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY updated_at DESC NULLS LAST, full_name ASC NULLS LAST,
             birth_date ASC NULLS LAST, registered_date ASC NULLS LAST) = 1),
scored AS (
  SELECT strftime(i.invoice_date, '%m-%Y') AS month, year(i.invoice_date) AS y,
         i.customer_id, sum(i.total) AS score
  FROM new_lines l
  JOIN new_invoices i ON i.invoice_id = l.invoice_id
  JOIN s ON s.customer_id = i.customer_id
  GROUP BY 1, 2, 3
),
best AS (
  SELECT * FROM scored
  QUALIFY row_number() OVER (PARTITION BY month ORDER BY score DESC NULLS LAST, customer_id) = 1
)
SELECT b.month, b.customer_id, s.full_name AS customer_name,
       CAST(b.y - year(s.birth_date) AS INTEGER) AS age
FROM best b JOIN s ON s.customer_id = b.customer_id),
e AS (WITH v AS (
  SELECT strftime(i.invoice_date, '%m-%Y') AS month, st.employee_id, st.full_name AS employee_name,
         sum(i.total) AS value
  FROM new_invoices i LEFT JOIN staff st ON st.employee_id = i.employee_id
  GROUP BY 1, 2, 3
)
SELECT month, employee_id, employee_name FROM v
QUALIFY row_number() OVER (PARTITION BY month ORDER BY value DESC NULLS LAST, employee_id ASC NULLS LAST) = 1)
SELECT r.month, r.revenue, p.product_name, p.units, p.product_sales,
       c.customer_id, c.customer_name, c.age, e.employee_id, e.employee_name
FROM r JOIN p ON p.month = r.month JOIN c ON c.month = r.month JOIN e ON e.month = r.month
