-- Acceptance of every distinct landed reply, with the first failed check.
-- WITH as in shared/replies.sql
SELECT ingest_seq, status, reject_reason IS NULL AS accepted, reject_reason FROM checked
