-- Per month, the employee with the greatest invoice total; unknown employees pool together.
WITH v AS (
  SELECT strftime(i.invoice_date, '%m-%Y') AS month, st.employee_id, st.full_name AS employee_name,
         sum(i.total) AS value
  FROM invoices i LEFT JOIN staff st ON st.employee_id = i.employee_id
  GROUP BY 1, 2, 3
)
SELECT month, employee_id, employee_name FROM v
QUALIFY row_number() OVER (PARTITION BY month ORDER BY value DESC NULLS LAST, employee_id ASC NULLS LAST) = 1
