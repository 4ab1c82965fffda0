SELECT DISTINCT sensor_id, zone, event_time, pm25, pm10, no2, aqi FROM air_readings
