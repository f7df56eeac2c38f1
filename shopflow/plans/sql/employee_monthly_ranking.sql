-- Employees ranked within each month by stored revenue, ties sharing a rank.
WITH g AS (SELECT strftime(invoice_date, '%m-%Y') AS month, employee_id, sum(total) AS revenue
           FROM invoices GROUP BY 1, 2)
SELECT month, employee_id, revenue,
  CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM g
