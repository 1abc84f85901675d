-- Accounts with no follows row at all (DuckDB).
SELECT account_id FROM accounts WHERE account_id NOT IN (SELECT follower_id FROM follows WHERE follower_id IS NOT NULL) AND account_id NOT IN (SELECT followee_id FROM follows WHERE followee_id IS NOT NULL)
