-- Invoice lines except those with a zero or negative quantity.
SELECT * FROM invoice_lines WHERE NOT coalesce(qty <= 0, false)
