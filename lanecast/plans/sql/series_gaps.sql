SELECT
    station_id,
    lag(slot) OVER (PARTITION BY station_id ORDER BY slot) + INTERVAL 1 HOUR AS gap_start,
    slot - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', gap_start, slot) AS missing_hours
FROM (SELECT DISTINCT station_id, date_trunc('hour', date_time) AS slot FROM readings WHERE date_time IS NOT NULL)
QUALIFY missing_hours > 0
