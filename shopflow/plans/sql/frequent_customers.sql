-- Customers with at least 20 invoices.
SELECT customer_id, count(*) AS invoices, sum(total) AS revenue
FROM invoices WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 20
