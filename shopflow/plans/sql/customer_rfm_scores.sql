-- Each customer's score counts the strictly worse customers by comparing all of them.
WITH c AS (
  SELECT customer_id, CAST(DATE '2024-12-31' - max(invoice_date) AS INTEGER) AS days_since_last, count(*) AS invoices,
    CAST(sum(total) AS DECIMAL(28,2)) AS revenue
  FROM invoices WHERE customer_id IS NOT NULL AND invoice_date <= DATE '2024-12-31' GROUP BY 1),
r AS (SELECT *, count(*) OVER () AS n,
  rank() OVER (ORDER BY days_since_last DESC) - 1 AS wr,
  rank() OVER (ORDER BY invoices) - 1 AS wf,
  rank() OVER (ORDER BY revenue NULLS FIRST) - 1 AS wv FROM c)
SELECT customer_id, days_since_last, invoices, revenue, CAST(1 + 5 * wr // n AS INTEGER) AS recency_score,
  CAST(1 + 5 * wf // n AS INTEGER) AS frequency_score, CAST(1 + 5 * wv // n AS INTEGER) AS value_score
FROM r
