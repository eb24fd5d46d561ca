-- Trailing one-hour mean speed and peak gust at every reading.
WITH r AS (SELECT DISTINCT location_id, "timestamp", ff_10m_10, fx_10m_10 FROM ten_minute_readings)
SELECT "timestamp" AT TIME ZONE 'UTC' AS "timestamp", location_id,
       avg(CASE WHEN NOT isnan(ff_10m_10) THEN ff_10m_10 END) OVER w AS mean_speed_1h,
       max(CASE WHEN NOT isnan(fx_10m_10) THEN fx_10m_10 END) OVER w AS max_gust_1h,
       count(*) OVER w AS n_window
FROM r
WINDOW w AS (PARTITION BY location_id ORDER BY epoch_us("timestamp")
             RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
