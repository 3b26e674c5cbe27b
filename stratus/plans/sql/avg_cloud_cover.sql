-- Mean cloud cover per city, cloudiest first.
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
SELECT city_name, round_even(sum(CAST(round((CASE WHEN isnan(clouds) THEN NULL ELSE clouds END) * 10000) AS BIGINT)) / (count(CASE WHEN isnan(clouds) THEN NULL ELSE clouds END) * 100.0), 0) / 100.0 + 0.0 AS avg_cloud_coverage
FROM period WHERE city_name IS NOT NULL GROUP BY city_name
ORDER BY avg_cloud_coverage DESC NULLS LAST, city_name
