-- Row counts of both archives from 2024-01-01 to the latest day of either table.
WITH analysis AS (
    SELECT f.observation_time
    FROM observation_facts f
    JOIN city_dim c ON f.city_id = c.city_id
    JOIN condition_dim w ON f.weather_id = w.weather_id
),
latest AS (
    SELECT greatest((SELECT max(CAST(observation_time AS DATE)) FROM observation_facts),
                    (SELECT max(CAST(make_timestamp(observation_time * 1000000) AS DATE)) FROM raw_readings)) AS d
),
days AS (SELECT CAST(g AS DATE) AS day FROM latest, generate_series(DATE '2024-01-01', latest.d, INTERVAL 1 DAY) t(g)),
a AS (SELECT CAST(observation_time AS DATE) AS day, count(*) AS n FROM analysis GROUP BY 1),
r AS (SELECT CAST(make_timestamp(observation_time * 1000000) AS DATE) AS day, count(*) AS n FROM raw_readings GROUP BY 1)
SELECT 'analysis' AS archive, days.day, coalesce(a.n, 0) AS row_count FROM days LEFT JOIN a USING (day)
UNION ALL
SELECT 'raw', days.day, coalesce(r.n, 0) FROM days LEFT JOIN r USING (day)
