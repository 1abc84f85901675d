-- Follows per event-time hour, without rows more than two hours behind earlier arrivals (DuckDB).
WITH p AS (SELECT arrival_time, MAX(event_time) AS m FROM follow_events GROUP BY arrival_time),
q AS (SELECT arrival_time, MAX(m) OVER (ORDER BY arrival_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM p),
ok AS (SELECT f.event_id, date_trunc('hour', arg_min(f.event_time, (f.arrival_time, f.event_time))) AS window_start FROM follow_events f JOIN q USING (arrival_time)
  WHERE lower(trim(f.action, ' 	')) = 'follow' AND (q.prior IS NULL OR f.event_time >= q.prior - INTERVAL 2 HOUR) GROUP BY f.event_id)
SELECT window_start, COUNT(*)::BIGINT AS new_follows FROM ok GROUP BY window_start
