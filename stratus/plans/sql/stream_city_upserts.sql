-- City dimension after merging accepted replies: the greatest ingest_seq per id wins.
-- WITH as in shared/replies.sql
, latest AS (
    SELECT city_id, city_name, country, latitude, longitude FROM (
        SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY ingest_seq DESC) AS rn FROM flat WHERE city_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT * FROM latest
UNION ALL SELECT * FROM city_dim WHERE city_id NOT IN (SELECT city_id FROM latest)
