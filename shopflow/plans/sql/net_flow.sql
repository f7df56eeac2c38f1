-- Money received minus money sent per account, written as a full join of two sums.
WITH t AS (SELECT DISTINCT ON (transfer_id) * FROM transfers),
r AS (SELECT receiver AS account, sum(amount) AS got, count(amount) AS ng FROM t GROUP BY 1),
s AS (SELECT sender AS account, sum(amount) AS sent, count(amount) AS ns FROM t GROUP BY 1)
SELECT coalesce(r.account, s.account) AS account,
  CASE WHEN coalesce(ng, 0) + coalesce(ns, 0) > 0
       THEN CAST(coalesce(got, 0) - coalesce(sent, 0) AS BIGINT) END AS net_change
FROM r FULL JOIN s ON r.account IS NOT DISTINCT FROM s.account
