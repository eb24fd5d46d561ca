-- Buckets where the stored rollup and the current readings disagree.
WITH cur AS (SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour_bucket, location_id,
       avg(dd_10) AS dd_10, avg(ff_10m_10) AS ff_10m_10, avg(fx_10m_10) AS fx_10m_10,
       avg(p_nap_msl_10) AS p_nap_msl_10, avg(tn_10cm_past_6h_10) AS tn_10cm_past_6h_10,
       avg(t_dryb_10) AS t_dryb_10, avg(tn_dryb_10) AS tn_dryb_10, avg(tx_dryb_10) AS tx_dryb_10,
       count(*) AS n_readings FROM (SELECT DISTINCT * FROM ten_minute_readings) GROUP BY 1, 2),
st AS (SELECT hour_bucket AT TIME ZONE 'UTC' AS hour_bucket, location_id, dd_10, ff_10m_10, fx_10m_10, p_nap_msl_10,
       tn_10cm_past_6h_10, t_dryb_10, tn_dryb_10, tx_dryb_10, n_readings FROM hourly_rollup),
j AS (SELECT coalesce(s.hour_bucket, c.hour_bucket) AS hour_bucket, coalesce(s.location_id, c.location_id) AS location_id,
             s.n_readings AS stored_n, c.n_readings AS current_n,
             [s.dd_10, s.ff_10m_10, s.fx_10m_10, s.p_nap_msl_10, s.tn_10cm_past_6h_10, s.t_dryb_10, s.tn_dryb_10, s.tx_dryb_10] AS sv,
             [c.dd_10, c.ff_10m_10, c.fx_10m_10, c.p_nap_msl_10, c.tn_10cm_past_6h_10, c.t_dryb_10, c.tn_dryb_10, c.tx_dryb_10] AS cv
      FROM st s FULL OUTER JOIN cur c ON s.hour_bucket = c.hour_bucket AND s.location_id = c.location_id),
k AS (SELECT *, CASE WHEN stored_n IS NULL THEN 'missing' WHEN current_n IS NULL THEN 'orphan'
                     WHEN stored_n <> current_n THEN 'count'
                     WHEN len(list_filter(range(1, 9), lambda i:
                          NOT ((sv[i] IS NULL AND cv[i] IS NULL) OR (isnan(sv[i]) AND isnan(cv[i]))
                               OR (sv[i] IS NOT NULL AND cv[i] IS NOT NULL AND NOT isnan(sv[i]) AND NOT isnan(cv[i])
                                   AND abs(sv[i] - cv[i]) <= 1e-9 * greatest(abs(sv[i]), abs(cv[i])))))) > 0 THEN 'value'
                END AS status FROM j)
SELECT hour_bucket, location_id, status, stored_n, current_n FROM k WHERE status IS NOT NULL
