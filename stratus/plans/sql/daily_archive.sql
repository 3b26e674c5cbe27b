-- Row counts of yesterday's analysis and raw archives.
WITH analysis AS (
    SELECT f.observation_time
    FROM observation_facts f
    JOIN city_dim c ON f.city_id = c.city_id
    JOIN condition_dim w ON f.weather_id = w.weather_id
)
SELECT 'analysis' AS archive, current_date - 1 AS day,
       (SELECT count(*) FROM analysis WHERE CAST(observation_time AS DATE) = current_date - 1) AS row_count
UNION ALL
SELECT 'raw', current_date - 1,
       (SELECT count(*) FROM raw_readings WHERE CAST(make_timestamp(observation_time * 1000000) AS DATE) = current_date - 1)
