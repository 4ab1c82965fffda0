SELECT seq, lookup_key, change_seq, route_name, terminal, scheduled_arrival_time,
       r.route_id IS NOT NULL AS schedule_match
FROM valid_bus_records b
LEFT JOIN route_states r ON r.route_id = b.lookup_key AND coalesce(r.changed_at, '-infinity') <= b.arrived_at
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY change_seq DESC NULLS LAST) = 1
