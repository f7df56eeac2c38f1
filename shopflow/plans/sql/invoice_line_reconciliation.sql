SELECT invoice_id, 'no_lines' AS problem, invoice_date, total, 0::BIGINT AS line_rows, NULL::BIGINT AS units
FROM invoices WHERE invoice_id NOT IN (SELECT invoice_id FROM invoice_lines)
UNION ALL
SELECT invoice_id, 'no_header', NULL, NULL, count(*), sum(qty)::BIGINT
FROM invoice_lines WHERE invoice_id NOT IN (SELECT invoice_id FROM invoices) GROUP BY invoice_id
