WITH judged AS (
    SELECT *, window_start + INTERVAL 60 MINUTE AS closes_at, max(event_time) OVER () AS final_time,
           max(event_time) OVER (ORDER BY epoch_us(arrived_at) // 43200000000
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_time
    FROM meter_readings
)
SELECT ward_id, window_start, sum(kwh_reading) AS total_kwh_consumed, avg(power_factor) AS avg_power_factor,
       max(voltage) AS peak_voltage, count(*) AS readings
FROM judged
WHERE (closes_at <= earlier_time) IS NOT TRUE AND closes_at <= final_time
GROUP BY ALL
