-- For every sales day, the customer who bought the most units.
WITH s AS (SELECT * FROM shoppers WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY updated_at DESC NULLS LAST, full_name ASC NULLS LAST,
             birth_date ASC NULLS LAST, registered_date ASC NULLS LAST) = 1),
u AS (
  SELECT i.invoice_date AS day, s.customer_id, s.full_name AS customer_name, CAST(sum(l.qty) AS BIGINT) AS units
  FROM invoice_lines l JOIN invoices i ON i.invoice_id = l.invoice_id
  JOIN s ON s.customer_id = i.customer_id
  GROUP BY 1, 2, 3)
SELECT * FROM u
QUALIFY row_number() OVER (PARTITION BY day ORDER BY units DESC NULLS LAST, customer_id) = 1
