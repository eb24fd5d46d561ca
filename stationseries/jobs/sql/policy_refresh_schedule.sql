-- Every run from 5 to 25 November 2024 with its window; the last run that holds an hour decides it.
WITH run AS (SELECT unnest(generate_series(TIMESTAMP '2024-11-05', TIMESTAMP '2024-11-25', INTERVAL 10 MINUTE)) AS ran),
bounds AS (SELECT ran, date_trunc('hour', ran - INTERVAL 1 MONTH + INTERVAL 3599 SECOND) AS first, date_trunc('hour', ran - INTERVAL 12 HOUR) AS past FROM run),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-10-01', TIMESTAMP '2024-11-25', INTERVAL 1 HOUR)) AS hour_bucket),
held AS (SELECT hour_bucket, max(ran) AS ran FROM hours JOIN bounds ON hour_bucket >= first AND hour_bucket < past GROUP BY 1),
r AS (SELECT DISTINCT * FROM ten_minute_readings)
SELECT hour_bucket AT TIME ZONE 'UTC' AS hour_bucket, location_id, dd_10, ff_10m_10, fx_10m_10, p_nap_msl_10,
       tn_10cm_past_6h_10, t_dryb_10, tn_dryb_10, tx_dryb_10, n_readings
FROM hourly_rollup WHERE hour_bucket AT TIME ZONE 'UTC' NOT IN (SELECT hour_bucket FROM held)
UNION ALL
SELECT hour_bucket, location_id, avg(dd_10), avg(ff_10m_10), avg(fx_10m_10), avg(p_nap_msl_10),
       avg(tn_10cm_past_6h_10), avg(t_dryb_10), avg(tn_dryb_10), avg(tx_dryb_10), count(*)
FROM r JOIN held ON hour_bucket = date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AND inserted_at AT TIME ZONE 'UTC' <= ran
GROUP BY 1, 2
