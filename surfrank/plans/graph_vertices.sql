-- Every id at either end of a follows row (DuckDB).
SELECT DISTINCT vertex_id FROM (SELECT follower_id AS vertex_id FROM follows UNION ALL SELECT followee_id FROM follows) WHERE vertex_id IS NOT NULL
