-- Distinct follow and unfollow events per followee (DuckDB).
SELECT dst AS followee_id, COUNT(*) FILTER (WHERE is_follow)::BIGINT AS follow_events, COUNT(*) FILTER (WHERE NOT is_follow)::BIGINT AS unfollow_events, (COUNT(*) FILTER (WHERE is_follow) - COUNT(*) FILTER (WHERE NOT is_follow))::BIGINT AS net FROM (SELECT DISTINCT ON (event_id) event_id, follower_id AS src, followee_id AS dst, event_time, lower(trim(action, ' 	')) = 'follow' AS is_follow FROM follow_events WHERE lower(trim(action, ' 	')) IN ('follow', 'unfollow') ORDER BY event_id, event_time DESC, src DESC, dst DESC, is_follow DESC) GROUP BY dst
