-- One row per city and day over the stored facts and those loaded from the replies.
-- WITH as in shared/replies.sql
, loaded AS (
SELECT ingest_seq AS observation_id, city_id, weather_id,
       CASE WHEN CAST(json_extract(a.body, '$.main.temp') AS DOUBLE) IS NULL OR isnan(CAST(json_extract(a.body, '$.main.temp') AS DOUBLE)) OR CAST(json_extract(a.body, '$.main.temp') AS DOUBLE) = 0 THEN NULL ELSE round_even(CAST(json_extract(a.body, '$.main.temp') AS DOUBLE) - 273.15, 2) + 0.0 END AS temperature,
       CASE WHEN CAST(json_extract(a.body, '$.main.feels_like') AS DOUBLE) IS NULL OR isnan(CAST(json_extract(a.body, '$.main.feels_like') AS DOUBLE)) OR CAST(json_extract(a.body, '$.main.feels_like') AS DOUBLE) = 0 THEN NULL ELSE round_even(CAST(json_extract(a.body, '$.main.feels_like') AS DOUBLE) - 273.15, 2) + 0.0 END AS temp_feels_like,
       CASE WHEN CAST(json_extract(a.body, '$.main.temp_min') AS DOUBLE) IS NULL OR isnan(CAST(json_extract(a.body, '$.main.temp_min') AS DOUBLE)) OR CAST(json_extract(a.body, '$.main.temp_min') AS DOUBLE) = 0 THEN NULL ELSE round_even(CAST(json_extract(a.body, '$.main.temp_min') AS DOUBLE) - 273.15, 2) + 0.0 END AS temp_min,
       CASE WHEN CAST(json_extract(a.body, '$.main.temp_max') AS DOUBLE) IS NULL OR isnan(CAST(json_extract(a.body, '$.main.temp_max') AS DOUBLE)) OR CAST(json_extract(a.body, '$.main.temp_max') AS DOUBLE) = 0 THEN NULL ELSE round_even(CAST(json_extract(a.body, '$.main.temp_max') AS DOUBLE) - 273.15, 2) + 0.0 END AS temp_max,
       humidity, wind_speed, wind_deg, rain, clouds,
       make_timestamp(observation_time * 1000000) AS observation_time
FROM flat JOIN accepted a USING (ingest_seq)
),
facts AS (
    SELECT city_id, observation_time, temperature, humidity, wind_speed, clouds, rain FROM observation_facts
    UNION ALL
    SELECT city_id, observation_time, temperature, humidity, wind_speed, clouds, rain FROM loaded
),
measures AS (
    SELECT city_id, CAST(observation_time AS DATE) AS day, rain,
           CASE WHEN NOT isnan(temperature) AND temperature <> -273.15 THEN temperature::DECIMAL(18, 6) END AS temperature, humidity,
           CASE WHEN NOT isnan(wind_speed) THEN wind_speed::DECIMAL(18, 6) END AS wind_speed,
           CASE WHEN NOT isnan(clouds) THEN clouds::DECIMAL(18, 6) END AS clouds
    FROM facts WHERE city_id IS NOT NULL AND observation_time <> TIMESTAMP '1970-01-01'
)
SELECT city_id, day, count(*) AS n_readings,
       round_even(sum(temperature), 2)::DOUBLE AS temperature_sum, count(temperature) AS temperature_count,
       min(temperature)::DOUBLE AS temperature_min, max(temperature)::DOUBLE AS temperature_max,
       sum(humidity)::DOUBLE AS humidity_sum, count(humidity) AS humidity_count,
       round_even(sum(wind_speed), 2)::DOUBLE AS wind_speed_sum, count(wind_speed) AS wind_speed_count, max(wind_speed)::DOUBLE AS wind_speed_max,
       round_even(sum(clouds), 2)::DOUBLE AS clouds_sum, count(clouds) AS clouds_count,
       coalesce(bool_or(rain > 0 AND NOT isnan(rain)), false) AS rainy
FROM measures GROUP BY ALL
