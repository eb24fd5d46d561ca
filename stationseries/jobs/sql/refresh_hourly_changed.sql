-- Rollup after recomputing buckets whose distinct reading count changed.
WITH cur AS (SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour_bucket, location_id,
       avg(dd_10) AS dd_10, avg(ff_10m_10) AS ff_10m_10, avg(fx_10m_10) AS fx_10m_10,
       avg(p_nap_msl_10) AS p_nap_msl_10, avg(tn_10cm_past_6h_10) AS tn_10cm_past_6h_10,
       avg(t_dryb_10) AS t_dryb_10, avg(tn_dryb_10) AS tn_dryb_10, avg(tx_dryb_10) AS tx_dryb_10,
       count(*) AS n_readings FROM (SELECT DISTINCT * FROM ten_minute_readings) GROUP BY 1, 2),
st AS (SELECT hour_bucket AT TIME ZONE 'UTC' AS hour_bucket, location_id, dd_10, ff_10m_10, fx_10m_10, p_nap_msl_10,
       tn_10cm_past_6h_10, t_dryb_10, tn_dryb_10, tx_dryb_10, n_readings FROM hourly_rollup)
SELECT st.* FROM st LEFT JOIN cur USING (hour_bucket, location_id)
WHERE coalesce(cur.n_readings, 0) = st.n_readings
UNION ALL
SELECT cur.* FROM cur LEFT JOIN st USING (hour_bucket, location_id)
WHERE cur.n_readings <> coalesce(st.n_readings, 0)
