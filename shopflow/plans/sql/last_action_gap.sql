-- Days between the UTC dates of each user's two latest actions.
WITH a AS (SELECT DISTINCT ON (action_id) * FROM user_actions WHERE user_id IS NOT NULL),
r AS (SELECT user_id, CAST(action_at AS DATE) AS d,
        row_number() OVER (PARTITION BY user_id ORDER BY action_at DESC) AS rn FROM a)
SELECT user_id, CAST(max(d) FILTER (WHERE rn = 1) - max(d) FILTER (WHERE rn = 2) AS INTEGER) AS days_elapsed
FROM r GROUP BY 1
