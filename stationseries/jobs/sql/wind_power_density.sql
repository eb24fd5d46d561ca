-- Air density and wind power per reading, then hourly means.
WITH r AS (SELECT DISTINCT * FROM ten_minute_readings
           WHERE isfinite(ff_10m_10) AND isfinite(p_nap_msl_10) AND isfinite(t_dryb_10)
             AND ff_10m_10 >= 0 AND p_nap_msl_10 > 0 AND t_dryb_10 > -273.15),
d AS (SELECT *, 100 * p_nap_msl_10 / (287.05 * (t_dryb_10 + 273.15)) AS density FROM r)
SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour_bucket, location_id,
       avg(density) AS air_density, avg(0.5 * density * pow(ff_10m_10, 3)) AS power_density, count(*) AS n_readings
FROM d GROUP BY 1, 2
