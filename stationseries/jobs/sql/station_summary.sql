-- One row per station: identity, position and extent of its readings.
WITH r AS (SELECT DISTINCT location_id, "timestamp" FROM ten_minute_readings),
s AS (SELECT location_id, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
             count(*) AS n_readings, count(DISTINCT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE)) AS n_days
      FROM r GROUP BY 1)
SELECT coalesce(l.id, s.location_id) AS location_id, l.knmi_id, l.name, l.x_coordinate, l.y_coordinate,
       s.first_timestamp AT TIME ZONE 'UTC' AS first_timestamp, s.last_timestamp AT TIME ZONE 'UTC' AS last_timestamp,
       coalesce(s.n_readings, 0) AS n_readings, coalesce(s.n_days, 0) AS n_days
FROM station_locations l FULL OUTER JOIN s ON l.id = s.location_id
