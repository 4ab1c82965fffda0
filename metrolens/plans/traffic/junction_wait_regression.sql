SELECT junction_id, count(*) AS readings, regr_slope(avg_wait_sec, vehicle_count) AS slope,
       regr_intercept(avg_wait_sec, vehicle_count) AS intercept,
       CASE WHEN count(DISTINCT avg_wait_sec) > 1 THEN regr_r2(avg_wait_sec, vehicle_count) END AS r_squared
FROM signal_readings
WHERE vehicle_count >= 0 AND avg_wait_sec >= 0
GROUP BY junction_id
HAVING count(*) >= 10 AND count(DISTINCT vehicle_count) >= 2
