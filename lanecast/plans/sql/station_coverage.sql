WITH present AS (
    SELECT DISTINCT station_id, date_trunc('hour', date_time) AS slot FROM readings WHERE date_time IS NOT NULL
), runs AS (
    SELECT station_id, count(*) AS n_hours
    FROM (SELECT *, slot - to_hours(row_number() OVER (PARTITION BY station_id ORDER BY slot)) AS run FROM present)
    GROUP BY station_id, run
), spans AS (
    SELECT
        station_id, min(date_time) AS first_time, max(date_time) AS last_time,
        date_diff('hour', date_trunc('hour', first_time), date_trunc('hour', last_time)) + 1 AS slots,
        count(DISTINCT date_time) FILTER (date_time <> date_trunc('hour', date_time)) AS off_hour_times
    FROM readings
    GROUP BY station_id
)
SELECT
    station_id, first_time, last_time, slots,
    sum(n_hours)::BIGINT AS hours_present,
    100 * (slots - hours_present) / slots AS missing_pct,
    max(n_hours) AS longest_run,
    off_hour_times
FROM spans JOIN runs USING (station_id)
GROUP BY station_id, first_time, last_time, slots, off_hour_times
