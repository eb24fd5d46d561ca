-- Responses per fetch day and HTTP status.
SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_day, status, count(*) AS n_rows,
       count(DISTINCT doc_seq) AS n_documents
FROM api_responses GROUP BY 1, 2
