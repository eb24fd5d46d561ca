-- Row, distinct-row, station and load-time statistics per UTC day.
WITH d AS (SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, * FROM ten_minute_readings)
SELECT day, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM d d2 WHERE d2.day = d.day)) AS n_distinct,
       count(DISTINCT location_id) AS n_stations,
       min(inserted_at) AT TIME ZONE 'UTC' AS first_inserted_at, max(inserted_at) AT TIME ZONE 'UTC' AS last_inserted_at
FROM d GROUP BY day
