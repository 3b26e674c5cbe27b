-- Conditions of the newest accepted reply per city.
-- WITH as in shared/replies.sql
, newest AS (
    SELECT * FROM (
        SELECT f.*, row_number() OVER (PARTITION BY city_id ORDER BY observation_time DESC, ingest_seq DESC) AS rn
        FROM flat f WHERE city_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT n.city_id, n.city_name AS city,
       CASE WHEN CAST(json_extract(a.body, '$.main.temp') AS DOUBLE) IS NULL OR isnan(CAST(json_extract(a.body, '$.main.temp') AS DOUBLE)) OR CAST(json_extract(a.body, '$.main.temp') AS DOUBLE) = 0 THEN NULL ELSE round_even(CAST(json_extract(a.body, '$.main.temp') AS DOUBLE) - 273.15, 2) + 0.0 END AS temperature,
       n.weather_main AS weather_condition,
       upper(substring(n.weather_description, 1, 1)) || lower(substring(n.weather_description, 2)) AS description,
       n.wind_speed, n.humidity,
       CASE WHEN CAST(json_extract(a.body, '$.main.temp_max') AS DOUBLE) IS NULL OR isnan(CAST(json_extract(a.body, '$.main.temp_max') AS DOUBLE)) OR CAST(json_extract(a.body, '$.main.temp_max') AS DOUBLE) = 0 THEN NULL ELSE round_even(CAST(json_extract(a.body, '$.main.temp_max') AS DOUBLE) - 273.15, 2) + 0.0 END AS high,
       CASE WHEN CAST(json_extract(a.body, '$.main.temp_min') AS DOUBLE) IS NULL OR isnan(CAST(json_extract(a.body, '$.main.temp_min') AS DOUBLE)) OR CAST(json_extract(a.body, '$.main.temp_min') AS DOUBLE) = 0 THEN NULL ELSE round_even(CAST(json_extract(a.body, '$.main.temp_min') AS DOUBLE) - 273.15, 2) + 0.0 END AS low,
       n.weather_icon AS icon
FROM newest n JOIN accepted a ON a.ingest_seq = n.ingest_seq
