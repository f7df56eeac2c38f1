-- Monthly revenue, top product, top customer and top employee side by side;
-- months missing from any part are left out.
WITH r AS (SELECT strftime(invoice_date, '%m-%Y') AS month, sum(total) AS revenue
FROM invoices
GROUP BY 1),
p AS (WITH sold AS (
  SELECT strftime(i.invoice_date, '%m-%Y') AS month, p.product_name,
         sum(l.qty) AS units, sum(l.qty * p.price) AS product_sales
  FROM invoice_lines l
  JOIN invoices i ON i.invoice_id = l.invoice_id
  JOIN products p ON p.product_id = l.product_id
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
  FROM invoice_lines l
  JOIN invoices i ON i.invoice_id = l.invoice_id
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
  FROM invoices i LEFT JOIN staff st ON st.employee_id = i.employee_id
  GROUP BY 1, 2, 3
)
SELECT month, employee_id, employee_name FROM v
QUALIFY row_number() OVER (PARTITION BY month ORDER BY value DESC NULLS LAST, employee_id ASC NULLS LAST) = 1)
SELECT r.month, r.revenue, p.product_name, p.units, p.product_sales,
       c.customer_id, c.customer_name, c.age, e.employee_id, e.employee_name
FROM r JOIN p ON p.month = r.month JOIN c ON c.month = r.month JOIN e ON e.month = r.month
