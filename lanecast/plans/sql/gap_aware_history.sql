WITH drifting AS (
    -- Rows lie one each in consecutive clock hours exactly where the drift stays the same.
    SELECT
        station_id, date_time, traffic_volume, traffic_volume::DOUBLE AS volume,
        date_trunc('hour', date_time)
            - to_hours(row_number() OVER (PARTITION BY station_id ORDER BY date_time)) AS drift
    FROM {dedup_by_severity}
)
SELECT
    station_id, date_time, traffic_volume,
    CASE WHEN lag(date_time, 1) OVER series = date_time - INTERVAL 1 HOUR
        THEN lag(volume, 1) OVER series END AS traffic_lag_1h,
    CASE WHEN lag(date_time, 24) OVER series = date_time - INTERVAL 24 HOUR
        THEN lag(volume, 24) OVER series END AS traffic_lag_24h,
    CASE WHEN lag(date_time, 168) OVER series = date_time - INTERVAL 168 HOUR
        THEN lag(volume, 168) OVER series END AS traffic_lag_168h,
    CASE WHEN count(volume) OVER last_3 = 3 AND min(drift) OVER last_3 = drift AND max(drift) OVER last_3 = drift
        THEN avg(volume) OVER last_3 END AS traffic_roll_mean_3h,
    CASE WHEN count(volume) OVER last_24 = 24 AND min(drift) OVER last_24 = drift AND max(drift) OVER last_24 = drift
        THEN avg(volume) OVER last_24 END AS traffic_roll_mean_24h
FROM drifting
WINDOW
    series AS (PARTITION BY station_id ORDER BY date_time),
    last_3 AS (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    last_24 AS (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
