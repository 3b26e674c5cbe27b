-- Condition dimension after merging raw rows: the greatest ingest_seq per weather_id wins.
WITH latest AS (
    SELECT weather_id, weather_main AS weather_condition, weather_description
    FROM (SELECT *, row_number() OVER (PARTITION BY weather_id ORDER BY ingest_seq DESC) AS rn
          FROM raw_readings WHERE weather_id IS NOT NULL) WHERE rn = 1
)
SELECT * FROM latest
UNION ALL
SELECT * FROM condition_dim WHERE weather_id NOT IN (SELECT weather_id FROM latest)
