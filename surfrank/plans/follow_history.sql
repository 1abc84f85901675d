-- Unbroken periods in which each pair's follow held (DuckDB).
WITH
ev AS (
  SELECT follower_id AS a, followee_id AS b, event_time AS t, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) = 'follow' AS f
  FROM follow_events
  WHERE lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('follow', 'unfollow')
  QUALIFY ROW_NUMBER() OVER (PARTITION BY follower_id, followee_id, event_time ORDER BY event_id DESC, f DESC) = 1
),
s AS (
  SELECT follower_id AS a, followee_id AS b, MIN(COALESCE(followed_at, '-infinity'::TIMESTAMP)) AS t
  FROM follows GROUP BY ALL
),
firsts AS (SELECT a, b, MIN(t) AS t0 FROM ev GROUP BY ALL),
c AS (
  SELECT a, b, t::TIMESTAMP AS t, f FROM ev
  UNION ALL
  SELECT a, b, t, TRUE FROM s LEFT JOIN firsts USING (a, b) WHERE t0 IS NULL OR t < t0
),
p AS (SELECT *, LAG(f, 1, FALSE) OVER (PARTITION BY a, b ORDER BY t) AS was FROM c),
q AS (SELECT *, LEAD(t) OVER (PARTITION BY a, b ORDER BY t) AS until FROM p WHERE f <> was)
SELECT a AS follower_id, b AS followee_id, CASE WHEN isfinite(t) THEN t END AS valid_from, until AS valid_to
FROM q WHERE f
