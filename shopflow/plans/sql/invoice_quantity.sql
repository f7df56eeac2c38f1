-- Units per invoice id found on the lines.
SELECT invoice_id, CAST(sum(qty) AS BIGINT) AS units FROM invoice_lines GROUP BY 1
