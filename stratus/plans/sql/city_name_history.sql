-- Every (city_id, city_name) pair of the raw rows with first and last time and reading count.
WITH raw AS (SELECT DISTINCT * FROM raw_readings)
SELECT city_id, city_name,
       min(make_timestamp(observation_time * 1000000)) AS first_seen,
       max(make_timestamp(observation_time * 1000000)) AS last_seen,
       count(*) AS n_readings
FROM raw WHERE city_id IS NOT NULL
GROUP BY city_id, city_name
