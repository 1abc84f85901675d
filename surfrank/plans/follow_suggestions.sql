-- Up to ten accounts that those an account follows follow most often (DuckDB).
WITH
e AS MATERIALIZED (SELECT DISTINCT follower_id AS src, followee_id AS dst FROM follows WHERE follower_id <> followee_id),
c AS (
  SELECT a.src AS account_id, b.dst AS suggested_id, COUNT(*) AS via
  FROM e a JOIN e b ON a.dst = b.src
  WHERE a.src <> b.dst AND a.src IN (SELECT account_id FROM accounts) AND b.dst IN (SELECT account_id FROM accounts)
  GROUP BY ALL
)
SELECT account_id, (ROW_NUMBER() OVER w)::INT AS place, suggested_id, via
FROM c ANTI JOIN e ON c.account_id = e.src AND c.suggested_id = e.dst
WINDOW w AS (PARTITION BY account_id ORDER BY via DESC, suggested_id)
QUALIFY place <= 10
