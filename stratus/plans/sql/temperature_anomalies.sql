-- Daily mean temperature of each city against the mean of the 30 days before.
WITH days AS (
    SELECT city_id, CAST(observation_time AS DATE) AS day, sum(CAST(round(temperature * 10000) AS BIGINT)) AS total, count(*) AS n
    FROM observation_facts
    WHERE city_id IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature) AND temperature <> -273.15
      AND observation_time <> TIMESTAMP '1970-01-01 00:00:00'
    GROUP BY 1, 2
),
sums AS (
    SELECT *, sum(total) OVER before AS usual_total, sum(n) OVER before AS usual_n
    FROM days
    WINDOW before AS (PARTITION BY city_id ORDER BY day RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
),
means AS (
    SELECT city_id, day, round_even(total / (n * 100.0), 0) / 100.0 + 0.0 AS avg_temperature,
           round_even(usual_total / (usual_n * 100.0), 0) / 100.0 + 0.0 AS usual_temperature
    FROM sums
)
SELECT city_id, day, avg_temperature, usual_temperature, round_even(avg_temperature - usual_temperature, 2) + 0.0 AS anomaly FROM means
