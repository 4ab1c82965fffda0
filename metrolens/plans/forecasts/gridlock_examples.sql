-- The readings whose risk is predicted, and whether an alert followed.
SELECT r.seq, r.junction_id, count(g.seq) OVER followers > 0 AS gridlock_follows
FROM signal_readings r LEFT JOIN traffic_gridlock g ON g.seq = r.seq
WINDOW followers AS (PARTITION BY r.junction_id ORDER BY r.seq ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)
QUALIFY count(*) OVER followers = 5 AND r.event_time::DATE = (max(r.event_time) OVER ())::DATE
