-- Stored facts with each defect by city; a row with several defects counts under each.
WITH marked AS (
    SELECT f.city_id,
           [CASE WHEN c.city_id IS NULL THEN 'unknown_city' END,
            CASE WHEN w.weather_id IS NULL THEN 'unknown_condition' END,
            CASE WHEN c.city_id IS NOT NULL AND c.city_name IS NULL THEN 'unnamed_city' END,
            CASE WHEN f.temperature = -273.15 THEN 'default_temperature' END,
            CASE WHEN f.observation_time = TIMESTAMP '1970-01-01 00:00:00' THEN 'default_time' END,
            CASE WHEN row_number() OVER (PARTITION BY f.observation_id) > 1 THEN 'repeated_row' END] AS defects
    FROM observation_facts f
    LEFT JOIN city_dim c ON f.city_id = c.city_id
    LEFT JOIN condition_dim w ON f.weather_id = w.weather_id
),
found AS (SELECT city_id, unnest(defects) AS defect FROM marked)
SELECT city_id, defect, count(*) AS n_rows FROM found WHERE defect IS NOT NULL GROUP BY city_id, defect
