-- Vertex count, total rank and commit flag per saved checkpoint (DuckDB).
WITH c AS (SELECT DISTINCT run_id, iteration, vertex_id, rank FROM rank_checkpoints), k AS (SELECT DISTINCT run_id, iteration FROM rank_runs WHERE state = 'committed')
SELECT c.run_id, c.iteration, COUNT(DISTINCT c.vertex_id)::BIGINT AS vertices, SUM(c.rank) AS total_mass, bool_or(k.run_id IS NOT NULL) AS committed FROM c LEFT JOIN k ON c.run_id = k.run_id AND c.iteration = k.iteration GROUP BY c.run_id, c.iteration
