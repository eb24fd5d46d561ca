-- The five strongest gusts per station, ties to the earlier reading.
WITH r AS (SELECT DISTINCT location_id, "timestamp", fx_10m_10, ff_10m_10 FROM ten_minute_readings
           WHERE fx_10m_10 IS NOT NULL AND NOT isnan(fx_10m_10)),
k AS (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY fx_10m_10 DESC, "timestamp") AS rank_no FROM r)
SELECT location_id, CAST(rank_no AS INTEGER) AS rank_no, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", fx_10m_10, ff_10m_10
FROM k WHERE rank_no <= 5
