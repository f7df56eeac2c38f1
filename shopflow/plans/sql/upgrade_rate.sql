-- Sum over users of F2 uses times purchases within 30 days of joining, over all users.
WITH a AS (SELECT DISTINCT ON (action_id) * FROM user_actions),
per AS (
  SELECT u.user_id,
    (SELECT count(*) FROM a WHERE a.user_id = u.user_id AND lower(rtrim(a.action)) = 'f2') AS f,
    (SELECT count(*) FROM a WHERE a.user_id = u.user_id AND lower(rtrim(a.action)) = 'p'
        AND CAST(a.action_at AS DATE) <= u.join_date + 30) AS q
  FROM app_users u)
SELECT CAST(round(CAST(sum(f * q) AS DECIMAL(38, 10)) / count(*), 2) AS DOUBLE) AS upgrade_rate FROM per
