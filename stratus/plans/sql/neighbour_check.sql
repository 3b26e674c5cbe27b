-- Mean difference between a city's temperatures and those of cities within 100 km in the same hour.
WITH cities AS (
    SELECT city_id, radians(latitude) AS lat, radians(longitude) AS lon FROM city_dim
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
),
near AS (
    SELECT a.city_id AS city, b.city_id AS neighbour FROM cities a JOIN cities b ON a.city_id <> b.city_id
    WHERE 2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2))) <= 100
),
readings AS (
    SELECT city_id, date_trunc('hour', observation_time) AS hour, CAST(round(temperature * 100) AS HUGEINT) AS hundredths FROM observation_facts
    WHERE NOT isnan(temperature) AND temperature <> -273.15 AND observation_time <> TIMESTAMP '1970-01-01'
),
pairs AS (
    SELECT n.city, n.neighbour, a.hundredths - b.hundredths AS difference
    FROM near n JOIN readings a ON a.city_id = n.city JOIN readings b ON b.city_id = n.neighbour AND b.hour = a.hour
),
sums AS (SELECT city, count(DISTINCT neighbour) AS n_neighbours, count(*) AS n_pairs, sum(difference)::HUGEINT AS total FROM pairs GROUP BY city),
parts AS (SELECT *, total // n_pairs - CASE WHEN total % n_pairs < 0 THEN 1 ELSE 0 END AS low FROM sums)
SELECT city AS city_id, n_neighbours, n_pairs,
       (low + CASE WHEN 2 * (total - low * n_pairs) > n_pairs OR (2 * (total - low * n_pairs) = n_pairs AND low % 2 <> 0) THEN 1 ELSE 0 END)::DOUBLE / 100 AS avg_difference
FROM parts
