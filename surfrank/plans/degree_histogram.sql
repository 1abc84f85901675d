-- Number of accounts per out- and in-degree (DuckDB).
WITH e AS (SELECT DISTINCT follower_id AS src, followee_id AS dst FROM follows), o AS (SELECT a.account_id, (SELECT COUNT(*) FROM e WHERE e.src = a.account_id) AS d FROM accounts a),
i AS (SELECT a.account_id, (SELECT COUNT(*) FROM e WHERE e.dst = a.account_id) AS d FROM accounts a)
SELECT 'out' AS direction, d::BIGINT AS degree, COUNT(*)::BIGINT AS account_count FROM o GROUP BY d
UNION ALL SELECT 'in', d::BIGINT, COUNT(*)::BIGINT FROM i GROUP BY d
