-- Runs of missing grid slots between consecutive grid readings.
WITH g AS (SELECT DISTINCT location_id, epoch_us("timestamp") // 600000000 AS slot
           FROM ten_minute_readings WHERE epoch_us("timestamp") % 600000000 = 0),
p AS (SELECT location_id, slot, lag(slot) OVER (PARTITION BY location_id ORDER BY slot) AS prev FROM g)
SELECT location_id, make_timestamp((prev + 1) * 600000000) AS gap_start,
       make_timestamp((slot - 1) * 600000000) AS gap_end, slot - prev - 1 AS n_missing
FROM p WHERE slot - prev > 1
