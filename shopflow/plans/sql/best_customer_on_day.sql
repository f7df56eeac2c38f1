-- The customer with the most units on 2024-12-24.
WITH s AS (SELECT * FROM shoppers WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY updated_at DESC NULLS LAST, full_name ASC NULLS LAST,
             birth_date ASC NULLS LAST, registered_date ASC NULLS LAST) = 1)
SELECT s.customer_id, s.full_name AS customer_name, strftime(i.invoice_date, '%d/%m/%Y') AS day,
       CAST(sum(l.qty) AS BIGINT) AS units
FROM invoice_lines l JOIN invoices i ON i.invoice_id = l.invoice_id
JOIN s ON s.customer_id = i.customer_id
WHERE i.invoice_date = DATE '2024-12-24'
GROUP BY 1, 2, 3
ORDER BY units DESC NULLS LAST, customer_id
LIMIT 1
