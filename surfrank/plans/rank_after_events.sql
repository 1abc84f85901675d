-- Ranks after ten damped steps on the graph with events applied (DuckDB).
WITH
v AS MATERIALIZED (SELECT account_id AS id FROM accounts),
e AS MATERIALIZED (SELECT COALESCE(d.src, s.src) AS src, COALESCE(d.dst, s.dst) AS dst FROM (SELECT DISTINCT follower_id AS src, followee_id AS dst FROM follows) s FULL JOIN (SELECT src, dst, arg_max(is_follow, (event_time, event_id)) AS present FROM (SELECT DISTINCT ON (event_id) event_id, follower_id AS src, followee_id AS dst, event_time, lower(trim(action, ' 	')) = 'follow' AS is_follow FROM follow_events WHERE lower(trim(action, ' 	')) IN ('follow', 'unfollow') ORDER BY event_id, event_time DESC, src DESC, dst DESC, is_follow DESC) GROUP BY src, dst) d ON s.src = d.src AND s.dst = d.dst WHERE COALESCE(d.present, s.src IS NOT NULL)),
n AS MATERIALIZED (SELECT COUNT(*)::DOUBLE AS n FROM v),
od AS MATERIALIZED (SELECT src, COUNT(*) AS out_degree FROM e GROUP BY src),
we AS MATERIALIZED (SELECT e.src, e.dst, 1.0::DOUBLE / od.out_degree AS w FROM e JOIN od USING (src)),
s0 AS MATERIALIZED (SELECT v.id, (od.src IS NULL) AS dangling, 1.0::DOUBLE / (SELECT n FROM n) AS rank FROM v LEFT JOIN od ON v.id = od.src),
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
SELECT id AS account_id, rank FROM s10
