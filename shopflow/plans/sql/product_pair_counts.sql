-- Co-purchase counts of product code pairs from raw line pairs.
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_count,
       count(DISTINCT a.invoice_id) AS invoices
FROM invoice_lines a JOIN invoice_lines b ON a.invoice_id = b.invoice_id AND a.product_id < b.product_id
GROUP BY 1, 2
