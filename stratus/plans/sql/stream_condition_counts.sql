-- Accepted replies per first weather condition.
-- WITH as in shared/replies.sql
SELECT weather_main AS weather_condition, count(*) AS count FROM flat WHERE weather_main IS NOT NULL GROUP BY weather_main
