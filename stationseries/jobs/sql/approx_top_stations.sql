-- The ten stations with the most distinct documents (exact counts).
WITH c AS (SELECT knmi_id, CAST(count(DISTINCT doc_seq) AS DOUBLE) AS estimated_documents FROM api_responses GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY estimated_documents DESC, knmi_id) AS INTEGER) AS rank_no, knmi_id, estimated_documents
FROM c ORDER BY estimated_documents DESC, knmi_id LIMIT 10
