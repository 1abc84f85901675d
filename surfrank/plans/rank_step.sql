-- One damped step from uniform ranks (DuckDB).
WITH
v AS MATERIALIZED (SELECT account_id AS id FROM accounts),
e AS MATERIALIZED (SELECT DISTINCT follower_id AS src, followee_id AS dst FROM follows),
n AS MATERIALIZED (SELECT COUNT(*)::DOUBLE AS n FROM v),
od AS MATERIALIZED (SELECT src, COUNT(*) AS out_degree FROM e GROUP BY src),
we AS MATERIALIZED (SELECT e.src, e.dst, 1.0::DOUBLE / od.out_degree AS w FROM e JOIN od USING (src)),
s0 AS MATERIALIZED (SELECT v.id, (od.src IS NULL) AS dangling, 1.0::DOUBLE / (SELECT n FROM n) AS rank FROM v LEFT JOIN od ON v.id = od.src),
d1 AS MATERIALIZED (SELECT COALESCE(SUM(rank), 0.0::DOUBLE) AS mass FROM s0 WHERE dangling),
s1 AS MATERIALIZED (SELECT s.id, s.dangling, 0.15::DOUBLE / (SELECT n FROM n) + (1.0::DOUBLE - 0.15::DOUBLE) * (COALESCE(i.inflow, 0.0::DOUBLE) + (SELECT mass FROM d1) / (SELECT n FROM n)) AS rank
  FROM s0 s LEFT JOIN (SELECT we.dst AS id, SUM(q.rank * we.w) AS inflow FROM we JOIN s0 q ON we.src = q.id GROUP BY we.dst) i USING (id))
SELECT id AS account_id, rank FROM s1
