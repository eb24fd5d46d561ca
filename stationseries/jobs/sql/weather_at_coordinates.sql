-- Every site against every station observed in the hour; the three nearest count.
WITH h AS (SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour_bucket, location_id,
                  avg(ff_10m_10) AS ff, avg(p_nap_msl_10) AS p, avg(t_dryb_10) AS t
           FROM (SELECT DISTINCT * FROM ten_minute_readings) GROUP BY 1, 2),
site AS (SELECT * FROM station_locations WHERE id NOT IN (SELECT location_id FROM ten_minute_readings)),
n AS (SELECT h.*, site.id AS site_id,
             round(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(s.y_coordinate - site.y_coordinate) / 2), 2)
               + cos(radians(s.y_coordinate)) * cos(radians(site.y_coordinate))
                 * pow(sin(radians(s.x_coordinate - site.x_coordinate) / 2), 2)))), 9) AS km
      FROM h JOIN station_locations s ON s.id = h.location_id CROSS JOIN site
      WHERE isfinite(ff) AND isfinite(p) AND isfinite(t)
      QUALIFY row_number() OVER (PARTITION BY site.id, hour_bucket ORDER BY km, location_id) <= 3)
SELECT hour_bucket, site_id, sum(ff / km / km) / sum(1 / km / km) AS ff_10m_10, sum(p / km / km) / sum(1 / km / km) AS p_nap_msl_10,
       sum(t / km / km) / sum(1 / km / km) AS t_dryb_10, count(*) AS n_stations, min(km) AS nearest_km
FROM n GROUP BY 1, 2
