-- Invoices with an empty merchant_address column.
SELECT *, CAST(NULL AS VARCHAR) AS merchant_address FROM invoices
