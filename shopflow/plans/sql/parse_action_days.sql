-- Month-day-year texts parsed into dates; invalid shapes or dates give null and parsed false.
WITH a AS (SELECT DISTINCT ON (action_id) action_id, action_day FROM user_actions),
p AS (SELECT *, regexp_full_match(coalesce(action_day, ''), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}') AS ok FROM a),
q AS (SELECT *,
        CASE WHEN ok THEN try_cast(
          (CASE WHEN CAST(split_part(action_day, '-', 3) AS INT) < 50 THEN 2000 ELSE 1900 END
            + CAST(split_part(action_day, '-', 3) AS INT)) || '-' ||
          lpad(split_part(action_day, '-', 1), 2, '0') || '-' || lpad(split_part(action_day, '-', 2), 2, '0')
          AS DATE) END AS dd
      FROM p)
SELECT action_id, action_day, dd AS action_date,
  CASE WHEN action_day IS NULL THEN NULL ELSE dd IS NOT NULL END AS parsed
FROM q
