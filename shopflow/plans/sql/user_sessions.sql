-- A session begins with an action more than 30 minutes after the user's previous one.
WITH a AS (SELECT DISTINCT action_id, user_id, action, action_at FROM user_actions WHERE user_id IS NOT NULL),
b AS (SELECT *, coalesce(action_at > lag(action_at) OVER w + INTERVAL 30 MINUTE, true) AS begins FROM a
  WINDOW w AS (PARTITION BY user_id ORDER BY action_at, action_id)),
s AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY user_id ORDER BY action_at, action_id) AS no FROM b)
SELECT user_id, min(action_at) AS started_at, max(action_at) AS ended_at, count(*) AS actions,
  coalesce(bool_or(upper(rtrim(action)) = 'P'), false) AS purchased
FROM s GROUP BY user_id, no
