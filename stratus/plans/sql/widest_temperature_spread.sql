-- City with the largest mean per-reading max-min gap; nothing on a tie.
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
),
gaps AS (
    SELECT city_name, sum(CAST(round((temp_max - temp_min) * 10000) AS BIGINT)) AS s, count(*) AS n
    FROM period
    WHERE city_name IS NOT NULL AND temp_max IS NOT NULL AND temp_min IS NOT NULL
      AND NOT isnan(temp_max) AND NOT isnan(temp_min)
    GROUP BY city_name
),
spread AS (SELECT city_name, CAST(s AS DOUBLE) / (n * 10000.0) AS temp_variation FROM gaps)
SELECT city_name, temp_variation FROM spread
WHERE temp_variation = (SELECT max(temp_variation) FROM spread)
  AND (SELECT count(*) FROM spread WHERE temp_variation = (SELECT max(temp_variation) FROM spread)) = 1
