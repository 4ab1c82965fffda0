SELECT g.seq, g.junction_id, g.zone, g.event_time, count(a.seq) AS air_readings, avg(aqi) AS mean_aqi,
       max(aqi) AS peak_aqi
FROM traffic_gridlock g
LEFT JOIN air_readings a ON a.zone = g.zone AND a.event_time BETWEEN g.event_time AND g.event_time + INTERVAL 30 MINUTE
GROUP BY ALL
