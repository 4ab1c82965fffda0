SELECT zone, line_no AS profile_line, zone_name, population, number_of_schools, window_start, window_end,
       rolling_avg_aqi, readings, 'UNHEALTHY' AS advisory_level
FROM rolling_aqi JOIN zone_profile USING (zone)
WHERE rolling_avg_aqi > 150
