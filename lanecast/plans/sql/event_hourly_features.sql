WITH counts AS (
    SELECT event_type, date_trunc('hour', ts) AS hour_start, count(*) AS n_events
    FROM events
    WHERE ts IS NOT NULL AND event_type IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN count(*) OVER last_1 = 1 THEN lag(n_events, 1) OVER series END::DOUBLE AS lag_1h,
    CASE WHEN count(*) OVER last_24 = 24 THEN lag(n_events, 24) OVER series END::DOUBLE AS lag_24h,
    CASE WHEN count(*) OVER last_168 = 168 THEN lag(n_events, 168) OVER series END::DOUBLE AS lag_168h,
    CASE WHEN count(*) OVER last_3 = 3 THEN avg(n_events) OVER last_3 END AS roll_mean_3h,
    CASE WHEN count(*) OVER last_24 = 24 THEN avg(n_events) OVER last_24 END AS roll_mean_24h
FROM counts
WINDOW
    series AS (PARTITION BY event_type ORDER BY hour_start),
    last_1 AS (series RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING),
    last_3 AS (series RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING),
    last_24 AS (series RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING),
    last_168 AS (series RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
