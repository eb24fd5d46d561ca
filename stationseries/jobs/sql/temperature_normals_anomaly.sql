-- Readings more than three standard deviations from the hour-of-day normal.
WITH r AS (SELECT DISTINCT location_id, "timestamp", t_dryb_10,
                  CAST(hour("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS hod
           FROM ten_minute_readings WHERE t_dryb_10 IS NOT NULL AND NOT isnan(t_dryb_10)),
n AS (SELECT location_id, hod, avg(t_dryb_10) AS normal_mean, stddev_pop(t_dryb_10) AS normal_std FROM r GROUP BY 1, 2)
SELECT r."timestamp" AT TIME ZONE 'UTC' AS "timestamp", r.location_id, r.t_dryb_10, n.normal_mean, n.normal_std,
       (r.t_dryb_10 - n.normal_mean) / n.normal_std AS z
FROM r JOIN n USING (location_id, hod)
WHERE n.normal_std > 0 AND abs(r.t_dryb_10 - n.normal_mean) > 3 * n.normal_std
