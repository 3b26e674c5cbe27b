-- City dimension after merging raw rows: the greatest ingest_seq per city_id wins.
WITH latest AS (
    SELECT city_id, city_name, country, latitude, longitude FROM (
        SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY ingest_seq DESC) AS rn
        FROM raw_readings WHERE city_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT * FROM latest
UNION ALL
SELECT * FROM city_dim WHERE city_id NOT IN (SELECT city_id FROM latest)
