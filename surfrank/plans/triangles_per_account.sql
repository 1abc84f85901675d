-- Number of directed 3-cycles through each id (DuckDB).
WITH e AS (SELECT DISTINCT src, dst FROM (SELECT DISTINCT follower_id AS src, followee_id AS dst FROM follows) WHERE src <> dst),
t AS (SELECT a.src AS x, b.src AS y, c.src AS z FROM e a JOIN e b ON a.dst = b.src JOIN e c ON b.dst = c.src AND c.dst = a.src WHERE a.src < b.src AND a.src < c.src)
SELECT id AS account_id, COUNT(*)::BIGINT AS triangles FROM (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t) GROUP BY id
