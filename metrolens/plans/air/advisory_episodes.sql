WITH flagged AS (
    SELECT *, (window_start <= lag(window_end) OVER (PARTITION BY zone ORDER BY window_start)) IS NOT TRUE AS opens
    FROM rolling_aqi
    WHERE rolling_avg_aqi > 150
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY zone ORDER BY window_start) AS episode FROM flagged
), zones AS (
    SELECT * FROM zone_profile QUALIFY line_no = max(line_no) OVER (PARTITION BY zone)
)
SELECT zone, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS advisories,
       max(rolling_avg_aqi) AS peak_avg_aqi, number_of_schools,
       population * date_diff('minute', episode_start, episode_end) AS person_minutes
FROM numbered JOIN zones USING (zone)
GROUP BY zone, episode, number_of_schools, population
