-- Documents whose requested interval starts over a calendar month before they were fetched.
SELECT DISTINCT doc_seq, knmi_id, request_datetime, fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM api_responses
WHERE status < 300
  AND TRY_CAST(split_part(request_datetime, '/', 1) AS TIMESTAMPTZ) < fetched_at - INTERVAL 1 MONTH
