-- Completeness of each station-day on the ten-minute grid.
WITH r AS (SELECT DISTINCT location_id, "timestamp" FROM ten_minute_readings),
g AS (SELECT location_id, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day,
             (epoch_us("timestamp") % 600000000) = 0 AS on_grid FROM r)
SELECT location_id, day, count(*) FILTER (WHERE on_grid) AS n_on_grid,
       144 - count(*) FILTER (WHERE on_grid) AS n_missing,
       count(*) FILTER (WHERE NOT on_grid) AS n_off_grid,
       count(*) FILTER (WHERE on_grid) = 144 AS complete
FROM g GROUP BY 1, 2
