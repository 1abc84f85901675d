-- Latest committed rank of every account, per run (DuckDB).
WITH c AS (SELECT DISTINCT run_id, iteration, vertex_id, rank FROM rank_checkpoints), last AS (SELECT run_id, MAX(iteration) AS c FROM (SELECT DISTINCT run_id, iteration FROM rank_runs WHERE state = 'committed') GROUP BY run_id)
SELECT c.run_id, c.vertex_id, c.iteration, c.rank FROM c JOIN last ON c.run_id = last.run_id AND c.iteration = last.c WHERE c.vertex_id IN (SELECT account_id FROM accounts)
