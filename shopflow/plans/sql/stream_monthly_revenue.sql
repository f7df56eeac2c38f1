-- Same as the batch monthly revenue over all invoices.
SELECT strftime(invoice_date, '%m-%Y') AS month, sum(total) AS revenue
FROM invoices
GROUP BY 1
