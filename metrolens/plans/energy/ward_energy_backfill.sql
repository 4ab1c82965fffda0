SELECT ward_id, window_start, date, sum(kwh_reading) AS total_kwh_consumed, avg(power_factor) AS avg_power_factor,
       max(voltage) AS peak_voltage,
       CASE WHEN bool_and(is_old) THEN 'kept' WHEN bool_or(is_old) THEN 'updated' ELSE 'inserted' END AS outcome
FROM (
    SELECT *, arrived_at < (SELECT make_timestamp(epoch_us(max(arrived_at)))::DATE FROM smart_meters) AS is_old
    FROM meter_readings
)
GROUP BY ALL
