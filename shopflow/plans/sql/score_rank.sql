-- Dense rank of each score as the count of distinct scores at or above it (inequality join).
WITH p AS (SELECT DISTINCT score_id, score FROM scores WHERE score IS NOT NULL),
v AS (SELECT DISTINCT score FROM p)
SELECT p.score_id, p.score, (SELECT count(*) FROM v WHERE v.score >= p.score) AS score_rank FROM p
