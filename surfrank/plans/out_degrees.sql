-- Distinct followees per account (DuckDB).
SELECT a.account_id, COALESCE(o.d, 0)::BIGINT AS out_degree FROM accounts a LEFT JOIN (SELECT src, COUNT(*) AS d FROM (SELECT DISTINCT follower_id AS src, followee_id AS dst FROM follows) GROUP BY src) o ON a.account_id = o.src
