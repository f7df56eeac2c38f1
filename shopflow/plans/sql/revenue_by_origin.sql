-- Monthly units and list-price sales by country of origin.
SELECT strftime(i.invoice_date, '%m-%Y') AS month, p.origin, CAST(sum(l.qty) AS BIGINT) AS units,
       CAST(sum(l.qty * p.price) AS DECIMAL(38,2)) AS sales
FROM invoice_lines l JOIN invoices i ON i.invoice_id = l.invoice_id
JOIN products p ON p.product_id = l.product_id
GROUP BY 1, 2
