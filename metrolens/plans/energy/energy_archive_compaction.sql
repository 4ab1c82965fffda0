SELECT *, CASE WHEN settled THEN 1 ELSE files_before END AS files_after
FROM (
    SELECT ward_id, date, date + 1 <= (SELECT max(event_time) FROM meter_readings) - INTERVAL 45 MINUTE AS settled,
           count(*) AS windows, sum(total_kwh_consumed) AS total_kwh, max(peak_voltage) AS peak_voltage,
           count(DISTINCT hour(window_start) // 6) AS files_before
    FROM ward_energy_job
    WHERE archived
    GROUP BY ward_id, date
)
