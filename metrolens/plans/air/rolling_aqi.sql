SELECT zone, window_start, window_start + INTERVAL 10 MINUTE AS window_end, avg(aqi) AS rolling_avg_aqi,
       count(*) AS readings
FROM windowed_air_readings
GROUP BY ALL
