-- Exact per-name means of accepted replies, two decimals.
-- WITH as in shared/replies.sql
SELECT city_name,
       round_even(sum(CAST(round(t * 10000) AS BIGINT)) / (count(t) * 100.0), 0) / 100.0 + 0.0 AS avg_temperature,
       round_even(sum(CAST(round(humidity * 10000) AS BIGINT)) / (count(humidity) * 100.0), 0) / 100.0 + 0.0 AS avg_humidity,
       round_even(sum(CAST(round(wind_speed * 10000) AS BIGINT)) / (count(wind_speed) * 100.0), 0) / 100.0 + 0.0 AS avg_wind_speed
FROM (SELECT f.*, CASE WHEN CAST(json_extract(a.body, '$.main.temp') AS DOUBLE) IS NULL OR isnan(CAST(json_extract(a.body, '$.main.temp') AS DOUBLE)) OR CAST(json_extract(a.body, '$.main.temp') AS DOUBLE) = 0 THEN NULL ELSE round_even(CAST(json_extract(a.body, '$.main.temp') AS DOUBLE) - 273.15, 2) + 0.0 END AS t FROM flat f JOIN accepted a USING (ingest_seq))
WHERE city_name IS NOT NULL GROUP BY city_name
