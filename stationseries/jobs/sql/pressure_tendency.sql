-- Pressure change since the same station's reading exactly three hours earlier.
WITH r AS (SELECT DISTINCT location_id, "timestamp", p_nap_msl_10 FROM ten_minute_readings)
SELECT a."timestamp" AT TIME ZONE 'UTC' AS "timestamp", a.location_id, a.p_nap_msl_10,
       a.p_nap_msl_10 - b.p_nap_msl_10 AS tendency_3h
FROM r a LEFT JOIN r b ON b.location_id = a.location_id AND b."timestamp" = a."timestamp" - INTERVAL 3 HOUR
