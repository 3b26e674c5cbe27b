-- Analysis rows from the raw landing layer alone: newest names per city and code, exchanged coordinates put right.
WITH raw AS (SELECT DISTINCT * FROM raw_readings),
names AS (
    SELECT city_id, city_name, country FROM raw WHERE city_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY ingest_seq DESC) = 1
),
places AS (
    SELECT city_id, CASE WHEN observation_time < 1731628800 THEN longitude ELSE latitude END AS latitude,
           CASE WHEN observation_time < 1731628800 THEN latitude ELSE longitude END AS longitude
    FROM raw WHERE city_id IS NOT NULL AND observation_time <> 0
    QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY ingest_seq DESC) = 1
),
codes AS (
    SELECT weather_id, weather_main AS weather_condition, weather_description FROM raw WHERE weather_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY weather_id ORDER BY ingest_seq DESC) = 1
)
SELECT ingest_seq AS observation_id, make_timestamp(observation_time * 1000000) AS observation_time,
       city_id, n.city_name, n.country, p.latitude, p.longitude, weather_id, c.weather_condition, c.weather_description,
       CASE WHEN temperature <> 0 AND NOT isnan(temperature) THEN round_even(temperature - 273.15, 2) + 0.0 END AS temperature,
       CASE WHEN temp_feels_like <> 0 AND NOT isnan(temp_feels_like) THEN round_even(temp_feels_like - 273.15, 2) + 0.0 END AS temp_feels_like,
       CASE WHEN temp_min <> 0 AND NOT isnan(temp_min) THEN round_even(temp_min - 273.15, 2) + 0.0 END AS temp_min,
       CASE WHEN temp_max <> 0 AND NOT isnan(temp_max) THEN round_even(temp_max - 273.15, 2) + 0.0 END AS temp_max,
       humidity, CASE WHEN NOT isnan(wind_speed) THEN wind_speed END AS wind_speed, wind_deg,
       CASE WHEN NOT isnan(rain) THEN rain END AS rain, CASE WHEN NOT isnan(clouds) THEN clouds END AS clouds
FROM raw JOIN names n USING (city_id) LEFT JOIN places p USING (city_id) JOIN codes c USING (weather_id)
