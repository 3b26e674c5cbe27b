-- Analysis rows of yesterday.
WITH analysis AS (
    SELECT f.observation_id, f.observation_time, c.city_id, c.city_name, c.country, c.latitude, c.longitude,
           w.weather_id, w.weather_condition, w.weather_description,
           f.temperature, f.temp_feels_like, f.temp_min, f.temp_max, f.humidity, f.wind_speed, f.wind_deg, f.rain, f.clouds
    FROM observation_facts f
    JOIN city_dim c ON f.city_id = c.city_id
    JOIN condition_dim w ON f.weather_id = w.weather_id
)
SELECT * FROM analysis WHERE CAST(observation_time AS DATE) = current_date - 1
