-- Per month, the product name with the most units (ties: smallest name), sales at list price.
WITH sold AS (
  SELECT strftime(i.invoice_date, '%m-%Y') AS month, p.product_name,
         sum(l.qty) AS units, sum(l.qty * p.price) AS product_sales
  FROM invoice_lines l
  JOIN invoices i ON i.invoice_id = l.invoice_id
  JOIN products p ON p.product_id = l.product_id
  GROUP BY 1, 2
)
SELECT month, product_name, CAST(units AS BIGINT) AS units, CAST(product_sales AS DECIMAL(38,2)) AS product_sales
FROM sold
QUALIFY row_number() OVER (PARTITION BY month ORDER BY units DESC NULLS LAST, product_name) = 1
