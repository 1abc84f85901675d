-- Follow pairs holding at 2026-12-16 00:00 UTC (DuckDB).
WITH s AS (SELECT DISTINCT follower_id AS src, followee_id AS dst FROM follows WHERE followed_at IS NULL OR followed_at <= TIMESTAMP '2026-12-16 00:00:00'),
d AS (SELECT src, dst, arg_max(is_follow, (event_time, event_id)) AS present FROM (SELECT DISTINCT ON (event_id) event_id, follower_id AS src, followee_id AS dst, event_time, lower(trim(action, ' 	')) = 'follow' AS is_follow FROM follow_events WHERE lower(trim(action, ' 	')) IN ('follow', 'unfollow') AND event_time <= TIMESTAMP '2026-12-16 00:00:00' ORDER BY event_id, event_time DESC, src DESC, dst DESC, is_follow DESC) GROUP BY src, dst)
SELECT COALESCE(d.src, s.src) AS follower_id, COALESCE(d.dst, s.dst) AS followee_id FROM s FULL JOIN d ON s.src = d.src AND s.dst = d.dst WHERE COALESCE(d.present, s.src IS NOT NULL)
