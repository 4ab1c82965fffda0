-- Signal readings. Neighbouring readings of a junction that all breach, or all don't, share a run.
SELECT seq, arrived_at, junction_id, zone, event_time, avg_wait_sec, vehicle_count,
       date_trunc('hour', event_time) AS hour_start, avg_wait_sec > 180 AS breach,
       row_number() OVER (PARTITION BY junction_id ORDER BY seq)
       - row_number() OVER (PARTITION BY junction_id, avg_wait_sec > 180 ORDER BY seq) AS run
FROM decoded_records
WHERE topic = 'traffic_signals' AND event_time IS NOT NULL AND junction_id IS NOT NULL AND avg_wait_sec IS NOT NULL
