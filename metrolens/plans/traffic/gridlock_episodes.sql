SELECT min(seq) AS first_seq, junction_id, first(zone ORDER BY seq) AS zone, arg_min(event_time, seq) AS started_at,
       last(next_time ORDER BY seq) AS cleared_at, count(*) AS cycles, max(avg_wait_sec) AS peak_wait_sec,
       coalesce(sum(vehicle_count) FILTER (vehicle_count >= 0), 0) AS vehicles
FROM (SELECT *, lead(event_time) OVER (PARTITION BY junction_id ORDER BY seq) AS next_time FROM signal_readings)
WHERE breach
GROUP BY junction_id, run
HAVING count(*) >= 3
