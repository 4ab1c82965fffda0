WITH days AS (
    SELECT ward_id, date, sum(kwh_reading) AS total_kwh, count(DISTINCT meter_id) AS meters
    FROM meter_readings GROUP BY ALL
), peaks AS (
    SELECT ward_id, date, window_start AS peak_window_start, total_kwh_consumed AS peak_window_kwh
    FROM ward_energy_summary
    QUALIFY row_number() OVER (PARTITION BY ward_id, date ORDER BY round(total_kwh_consumed, 6) DESC, window_start) = 1
)
SELECT *, rank() OVER (PARTITION BY date ORDER BY round(total_kwh, 6) DESC)::INT AS city_rank,
       (SELECT total_kwh FROM days e WHERE e.ward_id = d.ward_id AND e.date = d.date - 1) AS previous_day_kwh
FROM days d JOIN peaks USING (ward_id, date)
