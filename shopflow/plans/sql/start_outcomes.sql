-- Each start with the user's next publish or cancel before their next start.
WITH a AS (SELECT DISTINCT ON (action_id) action_id, user_id, action_at, lower(rtrim(action)) AS kind
           FROM user_actions WHERE user_id IS NOT NULL),
n AS (SELECT *, lead(kind) OVER w AS next_kind, lead(action_at) OVER w AS next_at
      FROM a WHERE kind IN ('start', 'publish', 'cancel')
      WINDOW w AS (PARTITION BY user_id ORDER BY action_at, action_id))
SELECT action_id, user_id, action_at AS started_at,
       CASE WHEN next_kind IN ('publish', 'cancel') THEN next_kind ELSE 'open' END AS outcome,
       CASE WHEN next_kind IN ('publish', 'cancel') THEN next_at END AS ended_at
FROM n WHERE kind = 'start'
