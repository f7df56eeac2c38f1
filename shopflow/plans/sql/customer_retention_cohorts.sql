-- Share of each month's new customers who buy in each later month.
WITH f AS (SELECT customer_id, date_trunc('month', min(invoice_date)) AS c FROM invoices WHERE customer_id IS NOT NULL GROUP BY 1),
s AS (SELECT c, count(*) AS n FROM f GROUP BY 1)
SELECT strftime(f.c, '%m-%Y') AS cohort,
       CAST(date_diff('month', f.c, date_trunc('month', i.invoice_date)) AS INTEGER) AS months_after,
       s.n AS cohort_size, count(DISTINCT i.customer_id) AS customers,
       count(DISTINCT i.customer_id) / s.n AS retention
FROM invoices i JOIN f ON f.customer_id = i.customer_id JOIN s ON s.c = f.c
GROUP BY f.c, 2, s.n
