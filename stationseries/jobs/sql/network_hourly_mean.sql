-- Network-wide hourly means over all stations.
WITH r AS (SELECT DISTINCT * FROM ten_minute_readings)
SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour_bucket,
       avg(dd_10) AS dd_10, avg(ff_10m_10) AS ff_10m_10, avg(fx_10m_10) AS fx_10m_10,
       avg(p_nap_msl_10) AS p_nap_msl_10, avg(tn_10cm_past_6h_10) AS tn_10cm_past_6h_10,
       avg(t_dryb_10) AS t_dryb_10, avg(tn_dryb_10) AS tn_dryb_10, avg(tx_dryb_10) AS tx_dryb_10,
       count(DISTINCT location_id) AS n_stations, count(*) AS n_readings
FROM r GROUP BY 1
