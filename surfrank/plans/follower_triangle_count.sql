-- Directed 3-cycles of the follow graph, each counted once at its smallest id (DuckDB).
WITH e AS (SELECT DISTINCT src, dst FROM (SELECT DISTINCT follower_id AS src, followee_id AS dst FROM follows) WHERE src <> dst)
SELECT COUNT(*)::BIGINT AS triangles FROM e a JOIN e b ON a.dst = b.src JOIN e c ON b.dst = c.src AND c.dst = a.src
WHERE a.src < b.src AND a.src < c.src
