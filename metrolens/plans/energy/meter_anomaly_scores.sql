WITH usual AS (
    SELECT *, quantile_disc(kwh_reading, 0.5) OVER (PARTITION BY meter_id, hour(event_time) // 6) AS usual_kwh
    FROM final_meter_readings
)
SELECT seq, meter_id, kwh_reading, usual_kwh,
       quantile_disc(abs(kwh_reading - usual_kwh), 0.5)
           OVER (PARTITION BY meter_id, hour(event_time) // 6) AS spread_kwh,
       (kwh_reading - usual_kwh) / nullif(spread_kwh, 0) AS score
FROM usual
