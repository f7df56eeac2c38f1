-- Per year, counts of new and returning known customers.
WITH y AS (SELECT DISTINCT customer_id, strftime(invoice_date, '%Y') AS year FROM invoices
           WHERE customer_id IS NOT NULL),
f AS (SELECT year, year = min(year) OVER (PARTITION BY customer_id) AS is_new FROM y)
SELECT year, CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE NOT is_new) AS BIGINT) AS existing_customers
FROM f GROUP BY 1
