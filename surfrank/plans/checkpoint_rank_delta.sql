-- Rank movement between consecutive saved iterations of each run (DuckDB).
WITH c AS (SELECT DISTINCT run_id, iteration, vertex_id, rank FROM rank_checkpoints)
SELECT a.run_id, a.iteration, COUNT(*)::BIGINT AS vertices, SUM(abs(a.rank - b.rank)) AS l1_change, MAX(abs(a.rank - b.rank)) AS max_change FROM c a JOIN c b ON a.run_id = b.run_id AND a.vertex_id = b.vertex_id AND a.iteration = b.iteration + 1 GROUP BY a.run_id, a.iteration
