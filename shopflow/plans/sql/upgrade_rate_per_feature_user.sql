-- Share of F2 users who purchased within 30 days of joining.
WITH a AS (SELECT DISTINCT ON (action_id) * FROM user_actions),
per AS (
  SELECT u.user_id,
    (SELECT count(*) FROM a WHERE a.user_id = u.user_id AND lower(rtrim(a.action)) = 'f2') AS f,
    (SELECT count(*) FROM a WHERE a.user_id = u.user_id AND lower(rtrim(a.action)) = 'p'
        AND CAST(a.action_at AS DATE) <= u.join_date + 30) AS q
  FROM app_users u)
SELECT CASE WHEN count(*) FILTER (WHERE f > 0) > 0 THEN
  CAST(round(CAST(count(*) FILTER (WHERE f > 0 AND q > 0) AS DECIMAL(38, 10)) / count(*) FILTER (WHERE f > 0), 2) AS DOUBLE)
  END AS upgrade_rate FROM per
