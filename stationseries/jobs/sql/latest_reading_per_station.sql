-- Each station's reading with the greatest timestamp.
WITH r AS (SELECT DISTINCT * FROM ten_minute_readings)
SELECT location_id, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", dd_10, ff_10m_10, fx_10m_10, p_nap_msl_10,
       tn_10cm_past_6h_10, t_dryb_10, tn_dryb_10, tx_dryb_10, inserted_at AT TIME ZONE 'UTC' AS inserted_at
FROM r QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY "timestamp" DESC) = 1
