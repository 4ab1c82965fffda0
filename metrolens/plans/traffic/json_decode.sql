SELECT seq, doc IS NOT NULL AS well_formed, junction_id, zone, vehicle_count, avg_wait_sec, signal_phase, cycle_number,
       "timestamp", event_time
FROM decoded_records
WHERE topic = 'traffic_signals'
