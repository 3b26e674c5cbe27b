-- One row per reading: rows that agree in all but the id keep the lowest id.
SELECT min(observation_id) AS observation_id, city_id, weather_id, temperature, temp_feels_like, temp_min, temp_max,
       humidity, wind_speed, wind_deg, rain, clouds, observation_time
FROM observation_facts
GROUP BY city_id, weather_id, temperature, temp_feels_like, temp_min, temp_max, humidity, wind_speed, wind_deg, rain, clouds, observation_time
