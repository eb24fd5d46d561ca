-- Daily temperature extremes and strongest gust with its earliest time.
WITH r AS (SELECT DISTINCT * FROM ten_minute_readings),
d AS (
  SELECT location_id, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, "timestamp",
         CASE WHEN NOT isnan(tn_dryb_10) THEN tn_dryb_10 END AS tn,
         CASE WHEN NOT isnan(tx_dryb_10) THEN tx_dryb_10 END AS tx,
         CASE WHEN NOT isnan(fx_10m_10) THEN fx_10m_10 END AS fx
  FROM r),
g AS (SELECT location_id, day, min(tn) AS min_temperature, max(tx) AS max_temperature,
             max(fx) AS max_gust, count(*) AS n_readings FROM d GROUP BY 1, 2)
SELECT g.location_id, g.day, g.min_temperature, g.max_temperature, g.max_gust,
       (SELECT min(d."timestamp") FROM d WHERE d.location_id = g.location_id AND d.day = g.day
          AND d.fx = g.max_gust) AT TIME ZONE 'UTC' AS max_gust_time,
       g.n_readings
FROM g
