-- Per month, the customer with the greatest invoice total counted once per line.
WITH s AS (SELECT * FROM shoppers WHERE customer_id IS NOT NULL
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
FROM best b JOIN s ON s.customer_id = b.customer_id
