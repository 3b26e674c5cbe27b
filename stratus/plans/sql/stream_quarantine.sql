-- Rejected replies with their body and reason.
-- WITH as in shared/replies.sql
SELECT ingest_seq, status, body, reject_reason FROM checked WHERE reject_reason IS NOT NULL
