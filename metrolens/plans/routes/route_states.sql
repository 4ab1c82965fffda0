-- Each route's last timetable line, and all of its changes.
SELECT route_id, route_name, terminal, scheduled_arrival_time, NULL::BIGINT AS change_seq, NULL::TIMESTAMP AS changed_at
FROM route_schedule
WHERE route_id != ''
QUALIFY line_no = max(line_no) OVER (PARTITION BY route_id)
UNION ALL
SELECT record_key, route_name, terminal, scheduled_arrival_time, seq, arrived_at
FROM decoded_records
WHERE topic = 'route_changes' AND doc IS NOT NULL AND record_key != ''
