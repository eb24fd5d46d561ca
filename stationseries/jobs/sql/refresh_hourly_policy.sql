-- Rollup after the policy refresh at 2024-11-10 06:20 UTC: window [2024-10-10 07:00, 2024-11-09 18:00).
WITH r AS (SELECT DISTINCT * FROM ten_minute_readings
           WHERE "timestamp" >= TIMESTAMPTZ '2024-10-10 07:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-11-09 18:00:00+00')
SELECT hour_bucket AT TIME ZONE 'UTC' AS hour_bucket, location_id, dd_10, ff_10m_10, fx_10m_10, p_nap_msl_10,
       tn_10cm_past_6h_10, t_dryb_10, tn_dryb_10, tx_dryb_10, n_readings
FROM hourly_rollup
WHERE NOT (hour_bucket >= TIMESTAMPTZ '2024-10-10 07:00:00+00' AND hour_bucket < TIMESTAMPTZ '2024-11-09 18:00:00+00')
UNION ALL
SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour_bucket, location_id,
       avg(dd_10) AS dd_10, avg(ff_10m_10) AS ff_10m_10, avg(fx_10m_10) AS fx_10m_10,
       avg(p_nap_msl_10) AS p_nap_msl_10, avg(tn_10cm_past_6h_10) AS tn_10cm_past_6h_10,
       avg(t_dryb_10) AS t_dryb_10, avg(tn_dryb_10) AS tn_dryb_10, avg(tx_dryb_10) AS tx_dryb_10,
       count(*) AS n_readings
FROM r GROUP BY 1, 2
