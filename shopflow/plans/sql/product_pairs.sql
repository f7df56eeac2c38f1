-- The three most frequent named product pairs on one invoice.
SELECT pa.product_name || ' ' || pb.product_name AS product_pair, count(*) AS purchase_freq
FROM invoice_lines a JOIN invoice_lines b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id
JOIN products pa ON pa.product_id = a.product_id JOIN products pb ON pb.product_id = b.product_id
GROUP BY 1 ORDER BY purchase_freq DESC, product_pair LIMIT 3
