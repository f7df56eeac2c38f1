-- Sum of stored invoice totals per 'MM-yyyy' month.
SELECT strftime(invoice_date, '%m-%Y') AS month, sum(total) AS revenue
FROM invoices
GROUP BY 1
