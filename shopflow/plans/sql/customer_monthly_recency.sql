WITH months AS (SELECT DISTINCT date_trunc('month', invoice_date)::DATE AS m FROM invoices),
firsts AS (SELECT customer_id, min(date_trunc('month', invoice_date))::DATE AS m FROM invoices
           WHERE customer_id IS NOT NULL GROUP BY customer_id),
spans AS (SELECT f.customer_id, months.m FROM firsts f JOIN months ON months.m >= f.m)
SELECT s.customer_id, strftime(s.m, '%m-%Y') AS month,
       coalesce(bool_or(i.invoice_date >= s.m), false) AS purchased,
       s.m - max(i.invoice_date) FILTER (i.invoice_date < s.m) AS days_since_previous
FROM spans s JOIN invoices i ON i.customer_id = s.customer_id AND i.invoice_date < s.m + INTERVAL 1 MONTH
GROUP BY s.customer_id, s.m
