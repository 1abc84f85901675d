-- Adjacency records after follow events, ranked ten steps on from their stored ranks (DuckDB).
WITH RECURSIVE f AS (SELECT file, line_no, string_split(line, ':') AS fl FROM adjacency_lines),
g AS (SELECT file, line_no, fl, len(fl) AS nf, fl[1] AS f1, fl[2] AS f2, fl[3] AS f3,
             list_filter(string_split(fl[2], ','), lambda x: x <> '') AS items FROM f),
c AS (SELECT *, (regexp_full_match(f1, '[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL) AS id_ok,
             list_bool_and(list_transform(items, lambda x: regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)) AS nb_ok,
             (regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(f3 AS DOUBLE))) AS rank_ok FROM g),
r AS (SELECT file, line_no, items, f1, f3, CASE WHEN nf < 3 THEN 'fields' WHEN NOT id_ok THEN 'id' WHEN NOT COALESCE(nb_ok, true) THEN 'neighbor' WHEN NOT COALESCE(rank_ok, false) THEN 'rank' END AS error FROM c)
, ok AS (SELECT CAST(f1 AS BIGINT) AS id, list_transform(items, lambda x: CAST(x AS BIGINT)) AS neighbors, CAST(f3 AS DOUBLE) AS rank FROM r WHERE error IS NULL),
best AS MATERIALIZED (SELECT id, max({'rank': rank, 'neighbors': neighbors}) AS b FROM ok GROUP BY id),
acted AS (SELECT follower_id AS id, followee_id AS dst, event_time, event_id, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM follow_events),
decided AS MATERIALIZED (SELECT id, dst, max({'t': event_time, 'e': event_id, 'f': act = 'follow'}).f AS follows FROM acted WHERE act IN ('follow', 'unfollow') GROUP BY id, dst),
listed AS (SELECT id, unnest(b.neighbors) AS dst FROM best),
edges AS MATERIALIZED (
  SELECT id, dst FROM listed ANTI JOIN (FROM decided WHERE NOT follows) USING (id, dst)
  UNION ALL SELECT id, dst FROM decided ANTI JOIN listed USING (id, dst) WHERE follows
),
ids AS MATERIALIZED (SELECT id FROM best UNION SELECT id FROM decided WHERE follows),
v AS MATERIALIZED (SELECT id, b.rank AS stored, (SELECT COUNT(*) FROM ids)::DOUBLE AS n FROM ids LEFT JOIN best USING (id)),
passes AS MATERIALIZED (
  SELECT id AS src, dst, 1 / COUNT(*) OVER (PARTITION BY id) AS part FROM edges
  UNION ALL SELECT d.id, v.id, 1 / v.n FROM v d, v WHERE d.id NOT IN (SELECT id FROM edges)
  UNION ALL SELECT id, id, 0 FROM v
),
steps AS (
  SELECT 0 AS step, id, COALESCE(stored, 1 / n) AS rank FROM v
  UNION ALL
  SELECT step + 1, v.id, 0.15 / v.n + 0.85 * SUM(steps.rank * part) FROM steps JOIN passes ON steps.id = src JOIN v ON v.id = dst WHERE step < 10 GROUP BY step, v.id, v.n
)
SELECT id, COALESCE(l.neighbors, []) AS neighbors, steps.rank::DOUBLE AS rank
FROM steps LEFT JOIN (SELECT id, list(dst ORDER BY dst) AS neighbors FROM edges GROUP BY id) l USING (id) WHERE step = 10
