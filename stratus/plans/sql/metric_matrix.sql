-- City means in long form, one row per metric and city.
WITH analysis AS (
    SELECT f.observation_id, f.observation_time, c.city_id, c.city_name, c.country, c.latitude, c.longitude,
           w.weather_id, w.weather_condition, w.weather_description,
           f.temperature, f.temp_feels_like, f.temp_min, f.temp_max, f.humidity, f.wind_speed, f.wind_deg, f.rain, f.clouds
    FROM observation_facts f
    JOIN city_dim c ON f.city_id = c.city_id
    JOIN condition_dim w ON f.weather_id = w.weather_id
),
m AS (
    SELECT city_name,
           round_even(sum(CAST(round((CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) * 10000) AS BIGINT)) / (count(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) * 100.0), 0) / 100.0 + 0.0 AS avg_temperature,
           round_even(sum(CAST(round((CASE WHEN isnan(humidity) THEN NULL ELSE humidity END) * 10000) AS BIGINT)) / (count(CASE WHEN isnan(humidity) THEN NULL ELSE humidity END) * 100.0), 0) / 100.0 + 0.0 AS avg_humidity,
           round_even(sum(CAST(round((CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END) * 10000) AS BIGINT)) / (count(CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END) * 100.0), 0) / 100.0 + 0.0 AS avg_wind_speed
    FROM analysis WHERE city_name IS NOT NULL GROUP BY city_name
)
SELECT 'avg_temperature' AS metric, city_name, avg_temperature AS value FROM m
UNION ALL SELECT 'avg_humidity', city_name, avg_humidity FROM m
UNION ALL SELECT 'avg_wind_speed', city_name, avg_wind_speed FROM m
