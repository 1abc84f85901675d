-- Directed 3-cycles of the co-purchase graph, each counted once (DuckDB).
WITH e AS (SELECT DISTINCT src, dst FROM (SELECT DISTINCT src, dst FROM (SELECT l_partkey AS src, lead(l_partkey) OVER (PARTITION BY l_orderkey ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST) AS dst FROM lineitem WHERE l_quantity >= 40) WHERE src IS NOT NULL AND dst IS NOT NULL) WHERE src <> dst)
SELECT COUNT(*)::BIGINT AS triangles FROM e a JOIN e b ON a.dst = b.src JOIN e c ON b.dst = c.src AND c.dst = a.src
WHERE a.src < b.src AND a.src < c.src
