-- Follow pairs plus an edge from each dangling account to sink -1 (DuckDB).
SELECT src, dst FROM (SELECT DISTINCT follower_id AS src, followee_id AS dst FROM follows) UNION ALL SELECT account_id AS src, -1::BIGINT AS dst FROM accounts WHERE account_id NOT IN (SELECT follower_id FROM follows WHERE follower_id IS NOT NULL)
