-- Fact rows loaded from accepted replies.
-- WITH as in shared/replies.sql
SELECT ingest_seq AS observation_id, city_id, weather_id,
       CASE WHEN CAST(json_extract(a.body, '$.main.temp') AS DOUBLE) IS NULL OR isnan(CAST(json_extract(a.body, '$.main.temp') AS DOUBLE)) OR CAST(json_extract(a.body, '$.main.temp') AS DOUBLE) = 0 THEN NULL ELSE round_even(CAST(json_extract(a.body, '$.main.temp') AS DOUBLE) - 273.15, 2) + 0.0 END AS temperature,
       CASE WHEN CAST(json_extract(a.body, '$.main.feels_like') AS DOUBLE) IS NULL OR isnan(CAST(json_extract(a.body, '$.main.feels_like') AS DOUBLE)) OR CAST(json_extract(a.body, '$.main.feels_like') AS DOUBLE) = 0 THEN NULL ELSE round_even(CAST(json_extract(a.body, '$.main.feels_like') AS DOUBLE) - 273.15, 2) + 0.0 END AS temp_feels_like,
       CASE WHEN CAST(json_extract(a.body, '$.main.temp_min') AS DOUBLE) IS NULL OR isnan(CAST(json_extract(a.body, '$.main.temp_min') AS DOUBLE)) OR CAST(json_extract(a.body, '$.main.temp_min') AS DOUBLE) = 0 THEN NULL ELSE round_even(CAST(json_extract(a.body, '$.main.temp_min') AS DOUBLE) - 273.15, 2) + 0.0 END AS temp_min,
       CASE WHEN CAST(json_extract(a.body, '$.main.temp_max') AS DOUBLE) IS NULL OR isnan(CAST(json_extract(a.body, '$.main.temp_max') AS DOUBLE)) OR CAST(json_extract(a.body, '$.main.temp_max') AS DOUBLE) = 0 THEN NULL ELSE round_even(CAST(json_extract(a.body, '$.main.temp_max') AS DOUBLE) - 273.15, 2) + 0.0 END AS temp_max,
       humidity, wind_speed, wind_deg, rain, clouds,
       make_timestamp(observation_time * 1000000) AS observation_time
FROM flat JOIN accepted a USING (ingest_seq)
