WITH hours AS (
    SELECT zone, hour_start, count(*) AS readings, avg(aqi) AS mean_aqi, max(aqi) AS peak_aqi
    FROM air_readings
    GROUP BY ALL
)
SELECT h.*, avg(pm25) AS pm25_24h, avg(pm10) AS pm10_24h, avg(no2) AS no2_24h, earlier.mean_aqi AS previous_day_aqi
FROM hours h
JOIN air_readings r ON r.zone = h.zone AND r.hour_start BETWEEN h.hour_start - INTERVAL 23 HOUR AND h.hour_start
LEFT JOIN hours earlier ON earlier.zone = h.zone AND earlier.hour_start = h.hour_start - INTERVAL 24 HOUR
GROUP BY ALL
