-- Suspicion after ten steps from followee to follower, restarting at suspended accounts (DuckDB).
WITH RECURSIVE
a AS MATERIALIZED (SELECT account_id AS id, COALESCE(LOWER(REGEXP_REPLACE(status, '^\s+|\s+$', '', 'g')) = 'suspended', FALSE) AS suspended FROM accounts),
v AS MATERIALIZED (SELECT id, suspended, CASE WHEN suspended THEN 1 / (SELECT COUNT(*) FROM a WHERE suspended) ELSE 0 END::DOUBLE AS s FROM a),
e AS MATERIALIZED (SELECT DISTINCT followee_id AS src, follower_id AS dst FROM follows WHERE followee_id IN (SELECT id FROM a) AND follower_id IN (SELECT id FROM a)),
passes AS MATERIALIZED (
  SELECT src, dst, 1 / COUNT(*) OVER (PARTITION BY src) AS part FROM e
  UNION ALL SELECT d.id, v.id, v.s FROM v d, v WHERE v.suspended AND d.id NOT IN (SELECT src FROM e)
  UNION ALL SELECT id, id, 0 FROM v
),
r AS (
  SELECT 0 AS step, id, s AS suspicion FROM v
  UNION ALL
  SELECT step + 1, v.id, 0.15 * v.s + 0.85 * SUM(suspicion * part) FROM r JOIN passes ON r.id = src JOIN v ON v.id = dst
  WHERE step < 10 GROUP BY step, v.id, v.s
)
SELECT id AS account_id, suspended, suspicion::DOUBLE AS suspicion FROM r JOIN v USING (id) WHERE step = 10
