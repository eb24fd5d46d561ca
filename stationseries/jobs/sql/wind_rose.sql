-- Wind rose: share of readings per direction sector and speed class.
WITH r AS (SELECT DISTINCT * FROM ten_minute_readings
           WHERE dd_10 IS NOT NULL AND ff_10m_10 IS NOT NULL AND NOT isnan(dd_10) AND NOT isnan(ff_10m_10)),
c AS (SELECT location_id,
             CASE WHEN ff_10m_10 = 0 THEN -1
                  ELSE CAST(floor((((dd_10 + 11.25) % 360 + 360) % 360) / 22.5) AS INTEGER) END AS sector,
             CASE WHEN ff_10m_10 < 2 THEN 0 WHEN ff_10m_10 < 5 THEN 1 WHEN ff_10m_10 < 8 THEN 2
                  WHEN ff_10m_10 < 11 THEN 3 ELSE 4 END AS speed_class
      FROM r)
SELECT location_id, sector, speed_class, count(*) AS n_readings,
       count(*) / sum(count(*)) OVER (PARTITION BY location_id) AS fraction
FROM c GROUP BY 1, 2, 3
