-- Documents fetched more than 48 hours after their interval ended.
WITH d AS (SELECT DISTINCT doc_seq, status, knmi_id, request_datetime, fetched_at FROM api_responses WHERE status < 300),
e AS (SELECT *, (epoch_us(fetched_at) - epoch_us(CAST(split_part(request_datetime, '/', 2) AS TIMESTAMPTZ))) / 3600e6 AS delay_hours FROM d)
SELECT doc_seq, knmi_id, request_datetime, fetched_at AT TIME ZONE 'UTC' AS fetched_at, delay_hours
FROM e WHERE delay_hours > 48
