SELECT * EXCLUDE (readings), window_end <= (SELECT max(event_time) FROM meter_readings) - INTERVAL 45 MINUTE AS archived
FROM ward_energy_summary
