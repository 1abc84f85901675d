-- One clean row per valid follow pair (DuckDB).
SELECT follower_id, followee_id, MIN(followed_at) AS first_followed_at, MAX(ingested_at) AS last_ingested_at, COUNT(*)::BIGINT AS raw_rows FROM follows
WHERE follower_id IN (SELECT account_id FROM accounts) AND followee_id IN (SELECT account_id FROM accounts) AND follower_id <> followee_id GROUP BY follower_id, followee_id
