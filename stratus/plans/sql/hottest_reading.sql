-- Hottest reading; ties to the lowest observation_id.
WITH analysis AS (
    SELECT f.observation_id, f.observation_time, c.city_id, c.city_name, c.country, c.latitude, c.longitude,
           w.weather_id, w.weather_condition, w.weather_description,
           f.temperature, f.temp_feels_like, f.temp_min, f.temp_max, f.humidity, f.wind_speed, f.wind_deg, f.rain, f.clouds
    FROM observation_facts f
    JOIN city_dim c ON f.city_id = c.city_id
    JOIN condition_dim w ON f.weather_id = w.weather_id
),
period AS (
    SELECT * FROM analysis
    WHERE observation_time BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND CAST(current_date + 1 AS TIMESTAMP)
)
SELECT city_name, temperature FROM period
WHERE temperature IS NOT NULL AND NOT isnan(temperature)
ORDER BY temperature DESC, observation_id ASC
LIMIT 1
