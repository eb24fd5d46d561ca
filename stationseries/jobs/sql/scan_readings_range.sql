-- Stored readings from 2024-10-10 to 2024-10-12 (UTC), copies included.
SELECT "timestamp" AT TIME ZONE 'UTC' AS "timestamp", location_id, dd_10, ff_10m_10, fx_10m_10, p_nap_msl_10,
       tn_10cm_past_6h_10, t_dryb_10, tn_dryb_10, tx_dryb_10, inserted_at AT TIME ZONE 'UTC' AS inserted_at
FROM ten_minute_readings
WHERE "timestamp" >= TIMESTAMPTZ '2024-10-10 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-10-12 00:00:00+00'
