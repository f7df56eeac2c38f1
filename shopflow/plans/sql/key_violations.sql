-- Invoice line keys held by two or more rows.
SELECT invoice_id, line_no, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT product_id, qty, entered_at FROM invoice_lines x
    WHERE x.invoice_id = l.invoice_id AND x.line_no = l.line_no)) AS distinct_rows
FROM invoice_lines l GROUP BY invoice_id, line_no HAVING count(*) >= 2
