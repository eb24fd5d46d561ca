-- Nearest other station by great-circle distance, ties to the lowest id.
WITH p AS (
  SELECT a.id, b.id AS nearest_id,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.y_coordinate - a.y_coordinate) / 2), 2)
           + cos(radians(a.y_coordinate)) * cos(radians(b.y_coordinate))
             * pow(sin(radians(b.x_coordinate - a.x_coordinate) / 2), 2)))) AS distance_km
  FROM station_locations a JOIN station_locations b ON a.id <> b.id)
SELECT s.id, p.nearest_id, p.distance_km
FROM station_locations s LEFT JOIN (
  SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_km, nearest_id) = 1) p USING (id)
