SELECT line_no, route_id AS record_key, row_number() OVER (PARTITION BY route_id ORDER BY line_no) AS version,
       json_object('route_id', route_id, 'route_name', route_name, 'scheduled_arrival_time', scheduled_arrival_time,
                   'terminal', terminal)::VARCHAR AS payload,
       route_name, terminal, scheduled_arrival_time
FROM route_schedule
WHERE route_id IS NOT NULL
