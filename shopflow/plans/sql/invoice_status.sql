-- Each invoice labelled by its units against a target of 100, with the printed message.
WITH u AS (SELECT invoice_id, sum(qty) AS units FROM invoice_lines GROUP BY 1)
SELECT i.invoice_id, CAST(u.units AS BIGINT) AS units,
  CASE WHEN u.units IS NULL THEN 'not_recorded' WHEN u.units < 100 THEN 'below' ELSE 'met' END AS status,
  CASE WHEN u.units IS NULL THEN 'SLSP chưa được ghi nhận'
       WHEN u.units < 100 THEN rpad(CAST(i.invoice_id AS VARCHAR), 30, ' ') || 'có SLSP không đạt'
       ELSE rpad(CAST(i.invoice_id AS VARCHAR), 30, ' ') || 'có ' || rpad(CAST(u.units AS VARCHAR), 30, ' ') || 'sản phẩm'
  END AS message
FROM invoices i LEFT JOIN u ON u.invoice_id = i.invoice_id
