-- Runs of at least 3 days with a temperature above 40.
WITH hot AS (
    SELECT city_id, CAST(observation_time AS DATE) AS day, max(temperature) AS peak
    FROM observation_facts
    WHERE city_id IS NOT NULL AND NOT isnan(temperature) AND temperature > 40 AND observation_time <> TIMESTAMP '1970-01-01'
    GROUP BY ALL
),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY city_id ORDER BY day) AS INTEGER) AS run FROM hot)
SELECT city_id, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days, max(peak) AS peak_temperature
FROM runs GROUP BY city_id, run HAVING count(*) >= 3
