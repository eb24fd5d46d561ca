-- Station 1's stored hours from 2024-10-05 to 2024-10-08 (UTC).
SELECT hour_bucket AT TIME ZONE 'UTC' AS hour_bucket, location_id, dd_10, ff_10m_10, fx_10m_10, p_nap_msl_10,
       tn_10cm_past_6h_10, t_dryb_10, tn_dryb_10, tx_dryb_10, n_readings
FROM hourly_rollup
WHERE location_id = 1 AND hour_bucket >= TIMESTAMPTZ '2024-10-05 00:00:00+00'
  AND hour_bucket < TIMESTAMPTZ '2024-10-08 00:00:00+00'
