-- Accounts that nobody follows (DuckDB).
SELECT account_id FROM accounts WHERE account_id NOT IN (SELECT followee_id FROM follows WHERE followee_id IS NOT NULL)
