-- Distinct followers per account (DuckDB).
SELECT a.account_id, COALESCE(i.d, 0)::BIGINT AS in_degree FROM accounts a LEFT JOIN (SELECT dst, COUNT(*) AS d FROM (SELECT DISTINCT follower_id AS src, followee_id AS dst FROM follows) GROUP BY dst) i ON a.account_id = i.dst
