-- Each reading with a zone, once for each of its ten windows.
SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(10))) AS window_start
FROM air_readings
WHERE zone IS NOT NULL
