-- Uniform starting rank 1/N (DuckDB).
SELECT account_id, 1.0::DOUBLE / (SELECT COUNT(*) FROM accounts) AS rank FROM accounts
