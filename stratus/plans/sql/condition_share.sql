-- Count and share (one decimal) of analysis rows per condition.
WITH analysis AS (
    SELECT f.observation_id, f.observation_time, c.city_id, c.city_name, c.country, c.latitude, c.longitude,
           w.weather_id, w.weather_condition, w.weather_description,
           f.temperature, f.temp_feels_like, f.temp_min, f.temp_max, f.humidity, f.wind_speed, f.wind_deg, f.rain, f.clouds
    FROM observation_facts f
    JOIN city_dim c ON f.city_id = c.city_id
    JOIN condition_dim w ON f.weather_id = w.weather_id
),
counts AS (SELECT weather_condition, count(*) AS count FROM analysis WHERE weather_condition IS NOT NULL GROUP BY weather_condition)
SELECT weather_condition, count, round_even(count * 1000.0 / (SELECT sum(count) FROM counts), 0) / 10.0 AS pct
FROM counts ORDER BY count DESC
