-- The stored rollup without its reading counts.
SELECT hour_bucket AT TIME ZONE 'UTC' AS hour_bucket, location_id, dd_10, ff_10m_10, fx_10m_10, p_nap_msl_10,
       tn_10cm_past_6h_10, t_dryb_10, tn_dryb_10, tx_dryb_10
FROM hourly_rollup
