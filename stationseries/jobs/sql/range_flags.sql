-- Plausibility rules that fire per distinct reading, in rule order.
WITH r AS (SELECT DISTINCT "timestamp", location_id, dd_10, ff_10m_10, fx_10m_10, p_nap_msl_10,
                  tn_10cm_past_6h_10, t_dryb_10, tn_dryb_10, tx_dryb_10 FROM ten_minute_readings),
f AS (SELECT "timestamp", location_id, list_filter([
        CASE WHEN NOT isnan(dd_10) AND (dd_10 < 0 OR dd_10 > 360) THEN 'dd_range' END,
        CASE WHEN NOT isnan(ff_10m_10) AND (ff_10m_10 < 0 OR ff_10m_10 > 75) THEN 'ff_range' END,
        CASE WHEN NOT isnan(fx_10m_10) AND (fx_10m_10 < 0 OR fx_10m_10 > 100) THEN 'fx_range' END,
        CASE WHEN NOT isnan(fx_10m_10) AND NOT isnan(ff_10m_10) AND fx_10m_10 < ff_10m_10 THEN 'gust_below_mean' END,
        CASE WHEN NOT isnan(p_nap_msl_10) AND (p_nap_msl_10 < 900 OR p_nap_msl_10 > 1080) THEN 'p_range' END,
        CASE WHEN (NOT isnan(tn_10cm_past_6h_10) AND (tn_10cm_past_6h_10 < -50 OR tn_10cm_past_6h_10 > 50))
               OR (NOT isnan(t_dryb_10) AND (t_dryb_10 < -50 OR t_dryb_10 > 50))
               OR (NOT isnan(tn_dryb_10) AND (tn_dryb_10 < -50 OR tn_dryb_10 > 50))
               OR (NOT isnan(tx_dryb_10) AND (tx_dryb_10 < -50 OR tx_dryb_10 > 50)) THEN 't_range' END,
        CASE WHEN (NOT isnan(tn_dryb_10) AND NOT isnan(t_dryb_10) AND tn_dryb_10 > t_dryb_10)
               OR (NOT isnan(t_dryb_10) AND NOT isnan(tx_dryb_10) AND t_dryb_10 > tx_dryb_10) THEN 't_order' END,
        CASE WHEN isnan(dd_10) OR isnan(ff_10m_10) OR isnan(fx_10m_10) OR isnan(p_nap_msl_10) OR isnan(tn_10cm_past_6h_10)
               OR isnan(t_dryb_10) OR isnan(tn_dryb_10) OR isnan(tx_dryb_10) THEN 'nan' END], lambda x: x IS NOT NULL) AS flags
      FROM r)
SELECT "timestamp" AT TIME ZONE 'UTC' AS "timestamp", location_id, flags FROM f WHERE len(flags) > 0
