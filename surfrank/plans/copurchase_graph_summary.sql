-- Counts describing the co-purchase graph (DuckDB).
WITH v AS (SELECT p_partkey AS id FROM part), e AS (SELECT DISTINCT src, dst FROM (SELECT l_partkey AS src, lead(l_partkey) OVER (PARTITION BY l_orderkey ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST) AS dst FROM lineitem WHERE l_quantity >= 40) WHERE src IS NOT NULL AND dst IS NOT NULL),
o AS (SELECT src AS id, COUNT(*) AS o FROM e GROUP BY src), i AS (SELECT dst AS id, COUNT(*) AS i FROM e GROUP BY dst),
pv AS (SELECT v.id, o.o, i.i FROM v LEFT JOIN o USING (id) LEFT JOIN i USING (id))
SELECT (SELECT COUNT(*) FROM pv)::BIGINT AS vertices, (SELECT COUNT(*) FROM e)::BIGINT AS edges,
 (SELECT COUNT(*) FROM pv WHERE o IS NULL)::BIGINT AS dangling, (SELECT COUNT(*) FROM pv WHERE i IS NULL)::BIGINT AS no_in_edge,
 (SELECT COUNT(*) FROM pv WHERE o IS NULL AND i IS NULL)::BIGINT AS isolated,
 (SELECT COUNT(*) FROM e WHERE src = dst)::BIGINT AS self_loops, (SELECT COALESCE(MAX(o), 0) FROM pv)::BIGINT AS max_out_degree
