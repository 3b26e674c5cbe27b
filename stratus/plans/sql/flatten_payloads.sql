-- Accepted replies as flat raw rows with the landing defaults.
-- WITH as in shared/replies.sql
SELECT ingest_seq, city_id, city_name, country, latitude, longitude, weather_id, weather_main, weather_description, weather_icon, base, temperature, temp_feels_like, temp_min, temp_max, pressure, humidity, sea_level, grnd_level, visibility, wind_speed, wind_deg, wind_gust, rain, clouds, observation_time, sys_type, id, sunrise, sunset, timezone, observation_id, observation_cod FROM flat
