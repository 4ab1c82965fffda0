SELECT seq, previous.seq AS previous_seq, bus_id, distance_metres,
       distance_metres * 3600000 / nullif(epoch_us(event_time) - epoch_us(previous.event_time), 0) AS implied_kmh
FROM bus_moves
WHERE distance_metres > 200 AND (implied_kmh <= 160) IS NOT TRUE
