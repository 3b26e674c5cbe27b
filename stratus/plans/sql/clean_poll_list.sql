-- Which entries of the poll list to keep, by the city that the service's newest accepted reply names.
-- WITH as in shared/replies.sql
, answers AS (
    SELECT a.location_ord, arg_max(f.city_id, (a.fetched_at, a.ingest_seq)) AS city_id
    FROM accepted a JOIN flat f USING (ingest_seq) WHERE f.city_id IS NOT NULL GROUP BY a.location_ord
),
statuses AS (SELECT location_ord, bool_and(status = 404) AS never_found FROM weather_payloads GROUP BY location_ord)
SELECT l.location_ord, l.city, l.country_code, a.city_id,
       CASE WHEN a.city_id IS NULL THEN CASE WHEN s.never_found THEN 'not_found' ELSE 'undecided' END
            WHEN l.location_ord = min(l.location_ord) OVER (PARTITION BY a.city_id) THEN 'keep' ELSE 'duplicate' END AS verdict
FROM poll_locations l LEFT JOIN answers a USING (location_ord) LEFT JOIN statuses s USING (location_ord)
