-- Counts describing the order-chain graph (DuckDB).
WITH v AS (SELECT o_orderkey AS id FROM orders), e AS (SELECT src, dst FROM (SELECT o_orderkey AS src, lead(o_orderkey) OVER (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey) AS dst FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL) WHERE src IS NOT NULL AND dst IS NOT NULL),
o AS (SELECT src AS id, COUNT(*) AS o FROM e GROUP BY src), i AS (SELECT dst AS id, COUNT(*) AS i FROM e GROUP BY dst),
pv AS (SELECT v.id, o.o, i.i FROM v LEFT JOIN o USING (id) LEFT JOIN i USING (id))
SELECT (SELECT COUNT(*) FROM pv)::BIGINT AS vertices, (SELECT COUNT(*) FROM e)::BIGINT AS edges,
 (SELECT COUNT(*) FROM pv WHERE o IS NULL)::BIGINT AS dangling, (SELECT COUNT(*) FROM pv WHERE i IS NULL)::BIGINT AS no_in_edge,
 (SELECT COUNT(*) FROM pv WHERE o IS NULL AND i IS NULL)::BIGINT AS isolated
