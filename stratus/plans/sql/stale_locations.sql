-- Poll locations without an accepted reply in the 6 hours before the newest fetch.
-- WITH as in shared/replies.sql
, per_location AS (
    SELECT location_ord,
           max(CASE WHEN reject_reason IS NULL THEN fetched_at END) AS last_accepted_at,
           arg_max(status, (fetched_at, ingest_seq)) AS last_status
    FROM checked
    GROUP BY location_ord
)
SELECT l.location_ord, l.city, p.last_accepted_at, p.last_status
FROM poll_locations l LEFT JOIN per_location p USING (location_ord)
WHERE p.last_accepted_at IS NULL
   OR p.last_accepted_at < (SELECT max(fetched_at) FROM weather_payloads) - INTERVAL 6 HOUR
