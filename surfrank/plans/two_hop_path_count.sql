-- Ordered follow paths X->Y->Z over distinct non-loop pairs (DuckDB).
WITH e AS (SELECT DISTINCT src, dst FROM (SELECT DISTINCT follower_id AS src, followee_id AS dst FROM follows) WHERE src <> dst)
SELECT COUNT(*)::BIGINT AS paths FROM e a JOIN e b ON a.dst = b.src
