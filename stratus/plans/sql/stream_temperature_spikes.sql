-- Accepted replies strictly above 40 degrees Celsius.
-- WITH as in shared/replies.sql
SELECT * FROM (
    SELECT ingest_seq, city_id, city_name, make_timestamp(observation_time * 1000000) AS observation_time,
           CASE WHEN CAST(json_extract(a.body, '$.main.temp') AS DOUBLE) IS NULL OR isnan(CAST(json_extract(a.body, '$.main.temp') AS DOUBLE)) OR CAST(json_extract(a.body, '$.main.temp') AS DOUBLE) = 0 THEN NULL ELSE round_even(CAST(json_extract(a.body, '$.main.temp') AS DOUBLE) - 273.15, 2) + 0.0 END AS temperature
    FROM flat JOIN accepted a USING (ingest_seq)
) WHERE temperature > 40
