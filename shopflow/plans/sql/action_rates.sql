-- Per user, publishes and cancels per start by integer division; null without starts.
WITH a AS (SELECT DISTINCT ON (action_id) * FROM user_actions),
c AS (SELECT user_id,
        count(*) FILTER (WHERE lower(rtrim(action)) = 'start') AS s,
        count(*) FILTER (WHERE lower(rtrim(action)) = 'publish') AS p,
        count(*) FILTER (WHERE lower(rtrim(action)) = 'cancel') AS k
      FROM a GROUP BY 1)
SELECT user_id,
  CASE WHEN s > 0 THEN CAST(p // s AS DOUBLE) END AS publish_rate,
  CASE WHEN s > 0 THEN CAST(k // s AS DOUBLE) END AS cancel_rate
FROM c
