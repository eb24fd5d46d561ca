-- doc_seq values landed more than once and whether the copies are equal.
SELECT doc_seq, count(*) AS n_copies,
       count(DISTINCT (knmi_id, request_datetime, status, fetched_at, body)) = 1 AS identical
FROM api_responses GROUP BY doc_seq HAVING count(*) >= 2
