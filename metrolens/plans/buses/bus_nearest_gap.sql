SELECT seq, p.route_id, bus_id, other_bus_id AS nearest_bus_id, distance_metres AS gap_metres
FROM bus_pings p LEFT JOIN (SELECT * FROM bus_comparisons WHERE scope = 'all' AND age_ms <= 90000) USING (seq)
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY distance_metres, other_bus_id) = 1
