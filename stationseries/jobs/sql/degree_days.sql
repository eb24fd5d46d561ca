-- Heating degree days (base 18) per station-day.
WITH r AS (SELECT DISTINCT * FROM ten_minute_readings WHERE t_dryb_10 IS NOT NULL AND NOT isnan(t_dryb_10))
SELECT location_id, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day,
       avg(t_dryb_10) AS mean_temperature, greatest(0.0, 18.0 - avg(t_dryb_10)) AS heating_degree_days,
       count(*) AS n_readings
FROM r GROUP BY 1, 2
