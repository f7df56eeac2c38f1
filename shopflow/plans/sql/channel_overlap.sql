-- Shares of users seen on mobile only, web only and both, by set operations.
WITH m AS (SELECT DISTINCT user_id FROM user_actions WHERE channel = 'mobile' AND user_id IS NOT NULL),
w AS (SELECT DISTINCT user_id FROM user_actions WHERE channel = 'web' AND user_id IS NOT NULL),
u AS (SELECT user_id FROM m UNION SELECT user_id FROM w),
n AS (SELECT (SELECT count(*) FROM u) AS nu,
             (SELECT count(*) FROM (SELECT user_id FROM m EXCEPT SELECT user_id FROM w)) AS om,
             (SELECT count(*) FROM (SELECT user_id FROM w EXCEPT SELECT user_id FROM m)) AS ow,
             (SELECT count(*) FROM (SELECT user_id FROM m INTERSECT SELECT user_id FROM w)) AS bo)
SELECT CASE WHEN nu > 0 THEN om / nu END AS mobile_fraction,
       CASE WHEN nu > 0 THEN ow / nu END AS web_fraction,
       CASE WHEN nu > 0 THEN bo / nu END AS both_fraction
FROM n
