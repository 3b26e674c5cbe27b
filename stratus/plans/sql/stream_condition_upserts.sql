-- Condition dimension after merging accepted replies: the greatest ingest_seq per id wins.
-- WITH as in shared/replies.sql
, latest AS (
    SELECT weather_id, weather_main AS weather_condition, weather_description FROM (
        SELECT *, row_number() OVER (PARTITION BY weather_id ORDER BY ingest_seq DESC) AS rn FROM flat WHERE weather_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT * FROM latest
UNION ALL SELECT * FROM condition_dim WHERE weather_id NOT IN (SELECT weather_id FROM latest)
