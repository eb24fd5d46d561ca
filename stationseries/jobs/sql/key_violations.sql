-- Null and repeated keys of the station and readings tables.
SELECT 'station_locations' AS table_name, 'not_null_id' AS check_name, 0 AS n_keys, count(*) FILTER (WHERE id IS NULL) AS n_rows FROM station_locations
UNION ALL SELECT 'station_locations', 'not_null_x_coordinate', 0, count(*) FILTER (WHERE x_coordinate IS NULL) FROM station_locations
UNION ALL SELECT 'station_locations', 'not_null_y_coordinate', 0, count(*) FILTER (WHERE y_coordinate IS NULL) FROM station_locations
UNION ALL SELECT 'station_locations', 'unique_id', count(*), coalesce(sum(n), 0)
  FROM (SELECT id, count(*) AS n FROM station_locations WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'station_locations', 'unique_x_y', count(*), coalesce(sum(n), 0)
  FROM (SELECT x_coordinate, y_coordinate, count(*) AS n FROM station_locations
        WHERE x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)
UNION ALL SELECT 'ten_minute_readings', 'not_null_timestamp', 0, count(*) FILTER (WHERE "timestamp" IS NULL) FROM ten_minute_readings
UNION ALL SELECT 'ten_minute_readings', 'not_null_location_id', 0, count(*) FILTER (WHERE location_id IS NULL) FROM ten_minute_readings
UNION ALL SELECT 'ten_minute_readings', 'unique_timestamp_location_id', count(*), coalesce(sum(n), 0)
  FROM (SELECT "timestamp", location_id, count(*) AS n FROM ten_minute_readings
        WHERE "timestamp" IS NOT NULL AND location_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)
