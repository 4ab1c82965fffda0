SELECT seq, other_seq, route_id, bus_id_1, bus_id_2, distance_metres, age_ms
FROM bus_comparisons
WHERE scope = 'all' AND distance_metres <= 200
