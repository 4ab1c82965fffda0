SELECT b.* EXCLUDE (arrived_at), route_name, terminal, scheduled_arrival_time, r.route_id IS NOT NULL AS schedule_match
FROM valid_bus_records b LEFT JOIN route_table_latest r ON r.route_id = b.lookup_key
