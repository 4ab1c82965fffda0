SELECT ward_id, date,
       row_number() OVER (PARTITION BY ward_id, date
           ORDER BY round(sum(kwh_reading), 6) DESC, meter_id)::INT AS meter_rank,
       meter_id, sum(kwh_reading) AS total_kwh, avg(power_factor) AS avg_power_factor
FROM final_meter_readings
GROUP BY ward_id, date, meter_id
QUALIFY meter_rank <= 10
