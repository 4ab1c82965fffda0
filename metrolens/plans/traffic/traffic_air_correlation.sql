WITH waits AS (SELECT zone, hour_start, avg(avg_wait_sec) AS wait FROM signal_readings GROUP BY ALL),
     air AS (SELECT zone, hour_start, avg(aqi) AS aqi FROM air_readings GROUP BY ALL)
SELECT w.zone, date_diff('hour', w.hour_start, a.hour_start)::INT AS lag_hours, count(*) AS pairs,
       CASE WHEN count(DISTINCT round(wait, 6)) > 1 AND count(DISTINCT round(aqi, 6)) > 1
            THEN corr(wait, aqi) END AS correlation
FROM waits w JOIN air a ON a.zone = w.zone AND a.hour_start BETWEEN w.hour_start AND w.hour_start + INTERVAL 3 HOUR
GROUP BY ALL
HAVING count(*) >= 6
