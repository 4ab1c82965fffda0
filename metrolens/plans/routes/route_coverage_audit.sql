SELECT coalesce(r.route_id, b.lookup_key) AS route_id,
       CASE WHEN r.route_id IS NULL THEN 'unscheduled' WHEN b.lookup_key IS NULL THEN 'unserved'
            ELSE 'served' END AS status,
       count(b.seq) AS records, count(DISTINCT b.bus_id) AS buses,
       count(*) FILTER (b.route_id IS DISTINCT FROM b.lookup_key) AS key_mismatches, max(b.event_time) AS last_seen
FROM route_table_latest r
FULL JOIN (SELECT * FROM valid_bus_records WHERE lookup_key != '') b ON r.route_id = b.lookup_key
GROUP BY r.route_id, b.lookup_key
