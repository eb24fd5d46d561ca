-- Pairs of stations within 0.002 degrees in both directions but not at the same position.
SELECT a.id AS id_a, b.id AS id_b, a.knmi_id AS knmi_id_a, b.knmi_id AS knmi_id_b,
       greatest(abs(a.x_coordinate - b.x_coordinate), abs(a.y_coordinate - b.y_coordinate)) AS distance
FROM station_locations a JOIN station_locations b ON a.id < b.id
WHERE abs(a.x_coordinate - b.x_coordinate) <= 0.002 AND abs(a.y_coordinate - b.y_coordinate) <= 0.002
  AND NOT (a.x_coordinate = b.x_coordinate AND a.y_coordinate = b.y_coordinate)
