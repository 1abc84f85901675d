-- Ranks and shares of rank mass at each percentile of every saved checkpoint (DuckDB).
WITH
r AS (SELECT DISTINCT run_id, iteration, vertex_id, rank FROM rank_checkpoints),
o AS (
  SELECT run_id, iteration, rank, ROW_NUMBER() OVER w AS k, COUNT(*) OVER g AS n,
    SUM(rank) OVER (w ROWS UNBOUNDED PRECEDING) AS lower, SUM(rank) OVER g AS total
  FROM r WINDOW w AS (PARTITION BY run_id, iteration ORDER BY rank, vertex_id), g AS (PARTITION BY run_id, iteration)
)
SELECT run_id, iteration, p::INT AS percentile, rank * n AS scaled_rank, CASE WHEN total <> 0 THEN lower / total END AS mass_share
FROM o JOIN (SELECT UNNEST(RANGE(1, 101)) AS p) ON k = (p * n + 99) // 100
