-- Hourly means on a gap-free hourly grid per station.
WITH cur AS (SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour_bucket, location_id,
       avg(dd_10) AS dd_10, avg(ff_10m_10) AS ff_10m_10, avg(fx_10m_10) AS fx_10m_10,
       avg(p_nap_msl_10) AS p_nap_msl_10, avg(tn_10cm_past_6h_10) AS tn_10cm_past_6h_10,
       avg(t_dryb_10) AS t_dryb_10, avg(tn_dryb_10) AS tn_dryb_10, avg(tx_dryb_10) AS tx_dryb_10,
       count(*) AS n_readings FROM (SELECT DISTINCT * FROM ten_minute_readings) GROUP BY 1, 2),
span AS (SELECT location_id, min(hour_bucket) AS lo, max(hour_bucket) AS hi FROM cur GROUP BY 1),
grid AS (SELECT location_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_bucket FROM span)
SELECT g.hour_bucket, g.location_id, c.dd_10, c.ff_10m_10, c.fx_10m_10, c.p_nap_msl_10, c.tn_10cm_past_6h_10,
       c.t_dryb_10, c.tn_dryb_10, c.tx_dryb_10, coalesce(c.n_readings, 0) AS n_readings
FROM grid g LEFT JOIN cur c USING (location_id, hour_bucket)
