-- Unordered pairs of ids that follow each other (DuckDB).
WITH e AS (SELECT DISTINCT follower_id AS src, followee_id AS dst FROM follows)
SELECT a.src AS a_id, a.dst AS b_id FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
