WITH facts AS (
    SELECT zone, event_time, aqi FROM air_readings
    UNION ALL BY NAME SELECT zone, event_time, avg_wait_sec FROM signal_readings
    UNION ALL BY NAME SELECT zone, event_time, 1 AS emergency FROM aqi_emergency
    UNION ALL BY NAME SELECT zone, event_time, 1 AS gridlock FROM traffic_gridlock
), zones AS (
    SELECT * FROM zone_profile QUALIFY line_no = max(line_no) OVER (PARTITION BY zone)
)
SELECT zone, date_trunc('hour', event_time) AS hour_start, zone_name, population, count(aqi) AS air_readings,
       avg(aqi) AS mean_aqi, count(avg_wait_sec) AS signal_readings, avg(avg_wait_sec) AS mean_wait_sec,
       count(emergency) AS emergencies, count(gridlock) AS gridlocks
FROM facts LEFT JOIN zones USING (zone)
WHERE zone IS NOT NULL
GROUP BY ALL
