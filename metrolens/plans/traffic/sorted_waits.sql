-- The waits whose quantiles are estimated.
SELECT zone, hour(event_time)::INT AS hour_of_day, list(avg_wait_sec ORDER BY avg_wait_sec) AS waits
FROM signal_readings
WHERE zone IS NOT NULL AND avg_wait_sec >= 0
GROUP BY ALL
