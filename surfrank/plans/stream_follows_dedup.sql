-- Each distinct follows row once (DuckDB).
SELECT DISTINCT follower_id, followee_id, followed_at, ingested_at, source FROM follows
