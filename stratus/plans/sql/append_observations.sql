-- Fact rows appended from raw rows not yet in observation_facts.
WITH raw AS (SELECT DISTINCT * FROM raw_readings)
SELECT ingest_seq AS observation_id, city_id, weather_id,
       CASE WHEN temperature IS NULL OR isnan(temperature) OR temperature = 0 THEN NULL ELSE round_even(temperature - 273.15, 2) + 0.0 END AS temperature, CASE WHEN temp_feels_like IS NULL OR isnan(temp_feels_like) OR temp_feels_like = 0 THEN NULL ELSE round_even(temp_feels_like - 273.15, 2) + 0.0 END AS temp_feels_like,
       CASE WHEN temp_min IS NULL OR isnan(temp_min) OR temp_min = 0 THEN NULL ELSE round_even(temp_min - 273.15, 2) + 0.0 END AS temp_min, CASE WHEN temp_max IS NULL OR isnan(temp_max) OR temp_max = 0 THEN NULL ELSE round_even(temp_max - 273.15, 2) + 0.0 END AS temp_max,
       humidity, CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed, wind_deg, CASE WHEN isnan(rain) THEN NULL ELSE rain END AS rain, CASE WHEN isnan(clouds) THEN NULL ELSE clouds END AS clouds,
       make_timestamp(observation_time * 1000000) AS observation_time
FROM raw
WHERE ingest_seq NOT IN (SELECT observation_id FROM observation_facts)
