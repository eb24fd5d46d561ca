-- Frost readings, frost hours and ground-frost readings per station-day.
WITH r AS (SELECT DISTINCT * FROM ten_minute_readings)
SELECT location_id, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE tn_dryb_10 < 0 AND NOT isnan(tn_dryb_10)) AS frost_readings,
       count(DISTINCT CASE WHEN tn_dryb_10 < 0 AND NOT isnan(tn_dryb_10)
                           THEN date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') END) AS frost_hours,
       count(*) FILTER (WHERE tn_10cm_past_6h_10 < 0 AND NOT isnan(tn_10cm_past_6h_10)) AS ground_frost_readings
FROM r GROUP BY 1, 2
