-- Rank held by accounts that follow nobody, per saved checkpoint (DuckDB).
WITH c AS (SELECT DISTINCT run_id, iteration, vertex_id, rank FROM rank_checkpoints), d AS (SELECT account_id FROM accounts WHERE account_id NOT IN (SELECT follower_id FROM follows WHERE follower_id IS NOT NULL))
SELECT run_id, iteration, COALESCE(SUM(CASE WHEN vertex_id IN (SELECT account_id FROM d) THEN rank END), 0.0::DOUBLE) AS dangling_mass FROM c GROUP BY run_id, iteration
