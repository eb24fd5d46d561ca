-- Fetch delay after the end of the requested interval, per requested day.
WITH d AS (SELECT DISTINCT doc_seq, status, request_datetime, fetched_at FROM api_responses WHERE status < 300),
e AS (SELECT CAST(substr(request_datetime, 1, 10) AS DATE) AS day,
             (epoch_us(fetched_at) - epoch_us(CAST(split_part(request_datetime, '/', 2) AS TIMESTAMPTZ))) / 3600e6 AS delay_hours
      FROM d)
SELECT day, count(*) AS n_documents, min(delay_hours) AS min_delay_hours, avg(delay_hours) AS avg_delay_hours,
       max(delay_hours) AS max_delay_hours
FROM e GROUP BY day
