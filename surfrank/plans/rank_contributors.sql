-- The ten followers that passed each account most rank in the tenth step (DuckDB).
WITH RECURSIVE
n AS MATERIALIZED (SELECT COUNT(*)::DOUBLE AS n FROM accounts),
e AS MATERIALIZED (SELECT src, dst, 1 / COUNT(*) OVER (PARTITION BY src) AS part FROM (SELECT DISTINCT follower_id AS src, followee_id AS dst FROM follows)),
passes AS MATERIALIZED (
  SELECT src, dst, part FROM e WHERE dst IN (SELECT account_id FROM accounts)
  UNION ALL SELECT d.account_id, v.account_id, 1 / n FROM accounts d, accounts v, n WHERE d.account_id NOT IN (SELECT src FROM e)
  UNION ALL SELECT account_id, account_id, 0 FROM accounts
),
r AS (
  SELECT 0 AS step, account_id AS id, 1 / n AS rank FROM accounts, n
  UNION ALL
  SELECT step + 1, dst, ANY_VALUE(0.15 / n) + 0.85 * SUM(rank * part) FROM r JOIN passes ON id = src, n WHERE step < 9 GROUP BY step, dst
),
c AS (SELECT dst AS account_id, src AS follower_id, ROUND(0.85 * rank * part * n, 6) AS contribution FROM e JOIN r ON id = src, n WHERE step = 9 AND dst IN (SELECT account_id FROM accounts))
SELECT account_id, (ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY contribution DESC, follower_id))::INT AS place, follower_id, contribution
FROM c QUALIFY place <= 10
