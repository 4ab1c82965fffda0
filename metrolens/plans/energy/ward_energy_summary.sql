SELECT ward_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end, sum(kwh_reading) AS total_kwh_consumed,
       avg(power_factor) AS avg_power_factor, max(voltage) AS peak_voltage, count(*) AS readings, date
FROM meter_readings
GROUP BY ALL
