-- Readings and rollup rows whose station id is unknown.
SELECT 'ten_minute_readings' AS table_name, location_id, count(*) AS n_rows,
       min("timestamp") AT TIME ZONE 'UTC' AS first_time, max("timestamp") AT TIME ZONE 'UTC' AS last_time
FROM (SELECT DISTINCT * FROM ten_minute_readings) r
WHERE location_id NOT IN (SELECT id FROM station_locations WHERE id IS NOT NULL)
GROUP BY location_id
UNION ALL
SELECT 'hourly_rollup', location_id, count(*), min(hour_bucket) AT TIME ZONE 'UTC', max(hour_bucket) AT TIME ZONE 'UTC'
FROM (SELECT DISTINCT * FROM hourly_rollup) h
WHERE location_id NOT IN (SELECT id FROM station_locations WHERE id IS NOT NULL)
GROUP BY location_id
