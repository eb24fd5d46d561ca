-- Station-days fetched more than once.
WITH d AS (SELECT DISTINCT doc_seq, status, knmi_id, request_datetime, fetched_at FROM api_responses)
SELECT knmi_id, request_datetime, count(*) AS n_documents, count(*) FILTER (WHERE status < 300) AS n_ok,
       min(fetched_at) AT TIME ZONE 'UTC' AS first_fetched_at, max(fetched_at) AT TIME ZONE 'UTC' AS last_fetched_at
FROM d GROUP BY 1, 2 HAVING count(*) >= 2
