-- Hourly station temperatures more than 5 degrees from the median of stations within 25 km.
WITH cur AS (SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour_bucket, location_id,
       avg(dd_10) AS dd_10, avg(ff_10m_10) AS ff_10m_10, avg(fx_10m_10) AS fx_10m_10,
       avg(p_nap_msl_10) AS p_nap_msl_10, avg(tn_10cm_past_6h_10) AS tn_10cm_past_6h_10,
       avg(t_dryb_10) AS t_dryb_10, avg(tn_dryb_10) AS tn_dryb_10, avg(tx_dryb_10) AS tx_dryb_10,
       count(*) AS n_readings FROM (SELECT DISTINCT * FROM ten_minute_readings) GROUP BY 1, 2),
t AS (SELECT hour_bucket, location_id, t_dryb_10 AS value FROM cur
      WHERE location_id IN (SELECT id FROM station_locations) AND t_dryb_10 IS NOT NULL AND NOT isnan(t_dryb_10)),
links AS (
  SELECT a.id AS location_id, b.id AS neighbour_id FROM station_locations a JOIN station_locations b ON a.id <> b.id
  WHERE 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.y_coordinate - a.y_coordinate) / 2), 2)
           + cos(radians(a.y_coordinate)) * cos(radians(b.y_coordinate))
             * pow(sin(radians(b.x_coordinate - a.x_coordinate) / 2), 2)))) <= 25.0),
m AS (SELECT t.hour_bucket, l.location_id, median(t.value) AS neighbour_median, count(*) AS n_neighbours
      FROM links l JOIN t ON t.location_id = l.neighbour_id GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT t.hour_bucket, t.location_id, t.value, m.neighbour_median, m.n_neighbours
FROM t JOIN m USING (hour_bucket, location_id)
WHERE abs(t.value - m.neighbour_median) > 5.0
