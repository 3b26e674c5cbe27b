-- Box-plot summary per city: interpolated quartiles, 1.5 IQR whiskers, outliers.
WITH analysis AS (
    SELECT f.observation_id, f.observation_time, c.city_id, c.city_name, c.country, c.latitude, c.longitude,
           w.weather_id, w.weather_condition, w.weather_description,
           f.temperature, f.temp_feels_like, f.temp_min, f.temp_max, f.humidity, f.wind_speed, f.wind_deg, f.rain, f.clouds
    FROM observation_facts f
    JOIN city_dim c ON f.city_id = c.city_id
    JOIN condition_dim w ON f.weather_id = w.weather_id
),
t AS (SELECT city_name, temperature AS t FROM analysis WHERE city_name IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)),
q AS (
    SELECT city_name, count(*) AS n_readings,
           quantile_cont(t, 0.25) AS q1, quantile_cont(t, 0.5) AS median, quantile_cont(t, 0.75) AS q3
    FROM t GROUP BY city_name
)
SELECT q.city_name, q.n_readings, q.q1, q.median, q.q3,
       min(t.t) FILTER (WHERE t.t >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(t.t) FILTER (WHERE t.t <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE t.t < q.q1 - 1.5 * (q.q3 - q.q1) OR t.t > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN t ON q.city_name = t.city_name
GROUP BY q.city_name, q.n_readings, q.q1, q.median, q.q3
