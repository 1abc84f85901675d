-- Follow pairs after applying every change event by latest event time (DuckDB).
SELECT src AS follower_id, dst AS followee_id FROM (SELECT COALESCE(d.src, s.src) AS src, COALESCE(d.dst, s.dst) AS dst FROM (SELECT DISTINCT follower_id AS src, followee_id AS dst FROM follows) s FULL JOIN (SELECT src, dst, arg_max(is_follow, (event_time, event_id)) AS present FROM (SELECT DISTINCT ON (event_id) event_id, follower_id AS src, followee_id AS dst, event_time, lower(trim(action, ' 	')) = 'follow' AS is_follow FROM follow_events WHERE lower(trim(action, ' 	')) IN ('follow', 'unfollow') ORDER BY event_id, event_time DESC, src DESC, dst DESC, is_follow DESC) GROUP BY src, dst) d ON s.src = d.src AND s.dst = d.dst WHERE COALESCE(d.present, s.src IS NOT NULL))
