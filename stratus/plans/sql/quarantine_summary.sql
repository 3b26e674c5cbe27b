-- Rejected replies per UTC fetch date and reason.
-- WITH as in shared/replies.sql
SELECT CAST(make_timestamp(CAST(epoch(fetched_at) AS BIGINT) * 1000000) AS DATE) AS fetch_date, reject_reason, count(*) AS n_replies
FROM checked WHERE reject_reason IS NOT NULL
GROUP BY ALL
ORDER BY fetch_date, reject_reason
