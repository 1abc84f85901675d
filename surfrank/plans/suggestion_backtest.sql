-- How many follow suggestions at each place were followed later, and the share of new follows found (DuckDB).
WITH
e AS MATERIALIZED (SELECT DISTINCT follower_id AS src, followee_id AS dst FROM follows WHERE follower_id <> followee_id),
c AS (
  SELECT a.src, b.dst, COUNT(*) AS via
  FROM e a JOIN e b ON a.dst = b.src
  WHERE a.src <> b.dst AND a.src IN (SELECT account_id FROM accounts) AND b.dst IN (SELECT account_id FROM accounts)
  GROUP BY ALL
),
s AS (
  SELECT src, dst, ROW_NUMBER() OVER (PARTITION BY src ORDER BY via DESC, dst) AS place
  FROM c ANTI JOIN e USING (src, dst) QUALIFY place <= 10
),
n AS MATERIALIZED (
  SELECT DISTINCT follower_id AS src, followee_id AS dst
  FROM follow_events v ANTI JOIN e ON v.follower_id = e.src AND v.followee_id = e.dst
  WHERE lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) = 'follow' AND follower_id <> followee_id
    AND follower_id IN (SELECT account_id FROM accounts) AND followee_id IN (SELECT account_id FROM accounts)
),
p AS (
  SELECT r.place, COUNT(s.src) AS suggested, COUNT(n.src) AS followed
  FROM range(1, 11) r(place) LEFT JOIN s USING (place) LEFT JOIN n ON n.src = s.src AND n.dst = s.dst
  GROUP BY ALL
)
SELECT place::INT AS place, suggested, followed,
  (SUM(followed) OVER (ORDER BY place))::DOUBLE / NULLIF((SELECT COUNT(*) FROM n), 0) AS found
FROM p
