-- Hourly extremes per station, ignoring null and NaN.
WITH r AS (SELECT DISTINCT * FROM ten_minute_readings)
SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour_bucket, location_id,
       min(CASE WHEN NOT isnan(tn_dryb_10) THEN tn_dryb_10 END) AS min_temperature,
       max(CASE WHEN NOT isnan(tx_dryb_10) THEN tx_dryb_10 END) AS max_temperature,
       max(CASE WHEN NOT isnan(fx_10m_10) THEN fx_10m_10 END) AS max_gust,
       min(CASE WHEN NOT isnan(p_nap_msl_10) THEN p_nap_msl_10 END) AS min_pressure,
       max(CASE WHEN NOT isnan(p_nap_msl_10) THEN p_nap_msl_10 END) AS max_pressure
FROM r GROUP BY 1, 2
