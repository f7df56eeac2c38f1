-- Distinct buying customers per month, and those buying for the first time.
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_date) AS m FROM invoices WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(m) AS first_m FROM a GROUP BY 1)
SELECT strftime(a.m, '%m-%Y') AS month, count(*) AS customers, count(*) FILTER (WHERE a.m = f.first_m) AS new_customers
FROM a JOIN f USING (customer_id) GROUP BY 1
