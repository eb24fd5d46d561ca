-- Distinct readings loaded at or before 2024-10-20 (UTC).
SELECT DISTINCT "timestamp" AT TIME ZONE 'UTC' AS "timestamp", location_id, dd_10, ff_10m_10, fx_10m_10, p_nap_msl_10,
       tn_10cm_past_6h_10, t_dryb_10, tn_dryb_10, tx_dryb_10, inserted_at AT TIME ZONE 'UTC' AS inserted_at
FROM ten_minute_readings WHERE inserted_at <= TIMESTAMPTZ '2024-10-20 00:00:00+00'
