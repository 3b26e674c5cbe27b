-- Status of the newest reply of every poll location and, when accepted, its conditions.
-- WITH as in shared/replies.sql
, newest AS (
    SELECT * FROM (
        SELECT c.*, row_number() OVER (PARTITION BY location_ord ORDER BY fetched_at DESC, ingest_seq DESC) AS rn FROM checked c
    ) WHERE rn = 1
)
SELECT l.location_ord, l.city, n.status, coalesce(n.reject_reason IS NULL AND n.ingest_seq IS NOT NULL, false) AS accepted,
       CASE WHEN n.reject_reason IS NULL THEN CASE WHEN CAST(json_extract(n.body, '$.main.temp') AS DOUBLE) IS NULL OR isnan(CAST(json_extract(n.body, '$.main.temp') AS DOUBLE)) OR CAST(json_extract(n.body, '$.main.temp') AS DOUBLE) = 0 THEN NULL ELSE round_even(CAST(json_extract(n.body, '$.main.temp') AS DOUBLE) - 273.15, 2) + 0.0 END END AS temperature,
       CASE WHEN n.reject_reason IS NULL THEN CASE WHEN CAST(json_extract(n.body, '$.main.temp_max') AS DOUBLE) IS NULL OR isnan(CAST(json_extract(n.body, '$.main.temp_max') AS DOUBLE)) OR CAST(json_extract(n.body, '$.main.temp_max') AS DOUBLE) = 0 THEN NULL ELSE round_even(CAST(json_extract(n.body, '$.main.temp_max') AS DOUBLE) - 273.15, 2) + 0.0 END END AS high,
       CASE WHEN n.reject_reason IS NULL THEN CASE WHEN CAST(json_extract(n.body, '$.main.temp_min') AS DOUBLE) IS NULL OR isnan(CAST(json_extract(n.body, '$.main.temp_min') AS DOUBLE)) OR CAST(json_extract(n.body, '$.main.temp_min') AS DOUBLE) = 0 THEN NULL ELSE round_even(CAST(json_extract(n.body, '$.main.temp_min') AS DOUBLE) - 273.15, 2) + 0.0 END END AS low,
       CASE WHEN n.reject_reason IS NULL THEN json_extract_string(n.body, '$.weather[0].main') END AS weather_condition,
       CASE WHEN n.reject_reason IS NULL THEN json_extract_string(n.body, '$.weather[0].icon') END AS icon,
       CASE WHEN n.reject_reason IS NULL THEN CAST(json_extract(n.body, '$.wind.speed') AS DOUBLE) END AS wind_speed,
       CASE WHEN n.reject_reason IS NULL THEN CAST(json_extract(n.body, '$.main.humidity') AS INTEGER) END AS humidity
FROM poll_locations l LEFT JOIN newest n ON l.location_ord = n.location_ord
