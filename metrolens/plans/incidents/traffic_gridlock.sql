SELECT seq, junction_id, zone, date_trunc('millisecond', event_time) AS event_time, avg_wait_sec
FROM signal_readings
WHERE breach
QUALIFY row_number() OVER (PARTITION BY junction_id, run ORDER BY seq) = 3
