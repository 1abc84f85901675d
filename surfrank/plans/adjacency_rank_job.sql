-- Ten damped steps from the stored ranks of the kept adjacency records (DuckDB).
WITH
f AS (SELECT file, line_no, string_split(line, ':') AS fl FROM adjacency_lines),
g AS (SELECT file, line_no, fl, len(fl) AS nf, fl[1] AS f1, fl[2] AS f2, fl[3] AS f3,
             list_filter(string_split(fl[2], ','), lambda x: x <> '') AS items FROM f),
c AS (SELECT *, (regexp_full_match(f1, '[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL) AS id_ok,
             list_bool_and(list_transform(items, lambda x: regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)) AS nb_ok,
             (regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f3 AS DOUBLE))) AS rank_ok FROM g),
r AS (SELECT file, line_no, items, f1, f3, CASE WHEN nf < 3 THEN 'fields' WHEN NOT id_ok THEN 'id' WHEN NOT COALESCE(nb_ok, true) THEN 'neighbor' WHEN NOT COALESCE(rank_ok, false) THEN 'rank' END AS error FROM c)
, ok AS (SELECT CAST(f1 AS BIGINT) AS id, list_transform(items, lambda x: CAST(x AS BIGINT)) AS neighbors, CAST(f3 AS DOUBLE) AS rank FROM r WHERE error IS NULL),
best AS (SELECT id, max({'rank': rank, 'neighbors': neighbors}) AS b FROM ok GROUP BY id),
rec AS MATERIALIZED (SELECT id, b.neighbors AS neighbors, b.rank AS rank FROM best),
v AS MATERIALIZED (SELECT id FROM rec),
e AS MATERIALIZED (SELECT id AS src, unnest(neighbors) AS dst FROM rec),
n AS MATERIALIZED (SELECT COUNT(*)::DOUBLE AS n FROM v),
od AS MATERIALIZED (SELECT src, COUNT(*) AS out_degree FROM e GROUP BY src),
we AS MATERIALIZED (SELECT e.src, e.dst, 1.0::DOUBLE / od.out_degree AS w FROM e JOIN od USING (src)),
st AS MATERIALIZED (SELECT id, rank FROM rec),
s0 AS MATERIALIZED (SELECT v.id, (od.src IS NULL) AS dangling, COALESCE(st.rank, 0.0::DOUBLE) AS rank FROM v LEFT JOIN od ON v.id = od.src LEFT JOIN st ON v.id = st.id),
d1 AS MATERIALIZED (SELECT COALESCE(SUM(rank), 0.0::DOUBLE) AS mass FROM s0 WHERE dangling),
s1 AS MATERIALIZED (SELECT s.id, s.dangling, 0.15::DOUBLE / (SELECT n FROM n) + (1.0::DOUBLE - 0.15::DOUBLE) * (COALESCE(i.inflow, 0.0::DOUBLE) + (SELECT mass FROM d1) / (SELECT n FROM n)) AS rank
  FROM s0 s LEFT JOIN (SELECT we.dst AS id, SUM(q.rank * we.w) AS inflow FROM we JOIN s0 q ON we.src = q.id GROUP BY we.dst) i USING (id)),
d2 AS MATERIALIZED (SELECT COALESCE(SUM(rank), 0.0::DOUBLE) AS mass FROM s1 WHERE dangling),
s2 AS MATERIALIZED (SELECT s.id, s.dangling, 0.15::DOUBLE / (SELECT n FROM n) + (1.0::DOUBLE - 0.15::DOUBLE) * (COALESCE(i.inflow, 0.0::DOUBLE) + (SELECT mass FROM d2) / (SELECT n FROM n)) AS rank
  FROM s1 s LEFT JOIN (SELECT we.dst AS id, SUM(q.rank * we.w) AS inflow FROM we JOIN s1 q ON we.src = q.id GROUP BY we.dst) i USING (id)),
d3 AS MATERIALIZED (SELECT COALESCE(SUM(rank), 0.0::DOUBLE) AS mass FROM s2 WHERE dangling),
s3 AS MATERIALIZED (SELECT s.id, s.dangling, 0.15::DOUBLE / (SELECT n FROM n) + (1.0::DOUBLE - 0.15::DOUBLE) * (COALESCE(i.inflow, 0.0::DOUBLE) + (SELECT mass FROM d3) / (SELECT n FROM n)) AS rank
  FROM s2 s LEFT JOIN (SELECT we.dst AS id, SUM(q.rank * we.w) AS inflow FROM we JOIN s2 q ON we.src = q.id GROUP BY we.dst) i USING (id)),
d4 AS MATERIALIZED (SELECT COALESCE(SUM(rank), 0.0::DOUBLE) AS mass FROM s3 WHERE dangling),
s4 AS MATERIALIZED (SELECT s.id, s.dangling, 0.15::DOUBLE / (SELECT n FROM n) + (1.0::DOUBLE - 0.15::DOUBLE) * (COALESCE(i.inflow, 0.0::DOUBLE) + (SELECT mass FROM d4) / (SELECT n FROM n)) AS rank
  FROM s3 s LEFT JOIN (SELECT we.dst AS id, SUM(q.rank * we.w) AS inflow FROM we JOIN s3 q ON we.src = q.id GROUP BY we.dst) i USING (id)),
d5 AS MATERIALIZED (SELECT COALESCE(SUM(rank), 0.0::DOUBLE) AS mass FROM s4 WHERE dangling),
s5 AS MATERIALIZED (SELECT s.id, s.dangling, 0.15::DOUBLE / (SELECT n FROM n) + (1.0::DOUBLE - 0.15::DOUBLE) * (COALESCE(i.inflow, 0.0::DOUBLE) + (SELECT mass FROM d5) / (SELECT n FROM n)) AS rank
  FROM s4 s LEFT JOIN (SELECT we.dst AS id, SUM(q.rank * we.w) AS inflow FROM we JOIN s4 q ON we.src = q.id GROUP BY we.dst) i USING (id)),
d6 AS MATERIALIZED (SELECT COALESCE(SUM(rank), 0.0::DOUBLE) AS mass FROM s5 WHERE dangling),
s6 AS MATERIALIZED (SELECT s.id, s.dangling, 0.15::DOUBLE / (SELECT n FROM n) + (1.0::DOUBLE - 0.15::DOUBLE) * (COALESCE(i.inflow, 0.0::DOUBLE) + (SELECT mass FROM d6) / (SELECT n FROM n)) AS rank
  FROM s5 s LEFT JOIN (SELECT we.dst AS id, SUM(q.rank * we.w) AS inflow FROM we JOIN s5 q ON we.src = q.id GROUP BY we.dst) i USING (id)),
d7 AS MATERIALIZED (SELECT COALESCE(SUM(rank), 0.0::DOUBLE) AS mass FROM s6 WHERE dangling),
s7 AS MATERIALIZED (SELECT s.id, s.dangling, 0.15::DOUBLE / (SELECT n FROM n) + (1.0::DOUBLE - 0.15::DOUBLE) * (COALESCE(i.inflow, 0.0::DOUBLE) + (SELECT mass FROM d7) / (SELECT n FROM n)) AS rank
  FROM s6 s LEFT JOIN (SELECT we.dst AS id, SUM(q.rank * we.w) AS inflow FROM we JOIN s6 q ON we.src = q.id GROUP BY we.dst) i USING (id)),
d8 AS MATERIALIZED (SELECT COALESCE(SUM(rank), 0.0::DOUBLE) AS mass FROM s7 WHERE dangling),
s8 AS MATERIALIZED (SELECT s.id, s.dangling, 0.15::DOUBLE / (SELECT n FROM n) + (1.0::DOUBLE - 0.15::DOUBLE) * (COALESCE(i.inflow, 0.0::DOUBLE) + (SELECT mass FROM d8) / (SELECT n FROM n)) AS rank
  FROM s7 s LEFT JOIN (SELECT we.dst AS id, SUM(q.rank * we.w) AS inflow FROM we JOIN s7 q ON we.src = q.id GROUP BY we.dst) i USING (id)),
d9 AS MATERIALIZED (SELECT COALESCE(SUM(rank), 0.0::DOUBLE) AS mass FROM s8 WHERE dangling),
s9 AS MATERIALIZED (SELECT s.id, s.dangling, 0.15::DOUBLE / (SELECT n FROM n) + (1.0::DOUBLE - 0.15::DOUBLE) * (COALESCE(i.inflow, 0.0::DOUBLE) + (SELECT mass FROM d9) / (SELECT n FROM n)) AS rank
  FROM s8 s LEFT JOIN (SELECT we.dst AS id, SUM(q.rank * we.w) AS inflow FROM we JOIN s8 q ON we.src = q.id GROUP BY we.dst) i USING (id)),
d10 AS MATERIALIZED (SELECT COALESCE(SUM(rank), 0.0::DOUBLE) AS mass FROM s9 WHERE dangling),
s10 AS MATERIALIZED (SELECT s.id, s.dangling, 0.15::DOUBLE / (SELECT n FROM n) + (1.0::DOUBLE - 0.15::DOUBLE) * (COALESCE(i.inflow, 0.0::DOUBLE) + (SELECT mass FROM d10) / (SELECT n FROM n)) AS rank
  FROM s9 s LEFT JOIN (SELECT we.dst AS id, SUM(q.rank * we.w) AS inflow FROM we JOIN s9 q ON we.src = q.id GROUP BY we.dst) i USING (id))
SELECT s10.id, rec.neighbors, s10.rank FROM s10 JOIN rec USING (id)
