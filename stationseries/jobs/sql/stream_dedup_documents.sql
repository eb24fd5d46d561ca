-- One row per distinct doc_seq.
SELECT DISTINCT doc_seq, knmi_id, request_datetime, status, fetched_at AT TIME ZONE 'UTC' AS fetched_at, body FROM api_responses
