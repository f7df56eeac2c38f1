-- Project spans per team: each open start paired with the first later open end (inequality join).
WITH t AS (SELECT * FROM tasks WHERE team_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL),
s AS (SELECT DISTINCT team_id, start_date AS d FROM t
      WHERE NOT EXISTS (SELECT 1 FROM t e WHERE e.team_id = t.team_id AND e.end_date = t.start_date)),
e AS (SELECT DISTINCT team_id, end_date AS d FROM t
      WHERE NOT EXISTS (SELECT 1 FROM t x WHERE x.team_id = t.team_id AND x.start_date = t.end_date))
SELECT s.team_id, s.d AS start_date, min(e.d) AS end_date, CAST(min(e.d) - s.d AS INTEGER) AS duration_days
FROM s JOIN e ON e.team_id = s.team_id AND e.d > s.d
GROUP BY 1, 2
