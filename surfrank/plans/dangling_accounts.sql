-- Accounts that follow nobody (DuckDB).
SELECT account_id FROM accounts WHERE account_id NOT IN (SELECT follower_id FROM follows WHERE follower_id IS NOT NULL)
