-- Maximal runs of consecutive grid readings with gusts of at least 15 m/s.
WITH g AS (SELECT DISTINCT location_id, epoch_us("timestamp") // 600000000 AS slot, fx_10m_10
           FROM ten_minute_readings
           WHERE epoch_us("timestamp") % 600000000 = 0 AND fx_10m_10 >= 15 AND NOT isnan(fx_10m_10)),
i AS (SELECT *, slot - row_number() OVER (PARTITION BY location_id ORDER BY slot) AS run FROM g)
SELECT location_id, make_timestamp(min(slot) * 600000000) AS start_time, make_timestamp(max(slot) * 600000000) AS end_time,
       count(*) AS n_readings, max(fx_10m_10) AS max_gust
FROM i GROUP BY location_id, run
