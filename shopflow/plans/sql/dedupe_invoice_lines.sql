-- Invoice lines without exact repeats.
SELECT DISTINCT * FROM invoice_lines
