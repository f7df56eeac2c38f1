-- Most visited page addresses of each UTC day, ties kept.
WITH a AS (SELECT DISTINCT ON (action_id) * FROM user_actions),
c AS (SELECT CAST(action_at AS DATE) AS day, page_url, count(page_url) AS n FROM a GROUP BY 1, 2)
SELECT day, page_url FROM c QUALIFY n = max(n) OVER (PARTITION BY day)
