-- Row counts of the five loaded retail tables.
SELECT 'products' AS table_name, count(*) AS rows FROM products
UNION ALL SELECT 'staff', count(*) FROM staff
UNION ALL SELECT 'shoppers', count(*) FROM shoppers
UNION ALL SELECT 'invoices', count(*) FROM invoices
UNION ALL SELECT 'invoice_lines', count(*) FROM invoice_lines
