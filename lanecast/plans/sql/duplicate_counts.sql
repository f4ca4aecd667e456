WITH by_row AS (
    SELECT station_id, sum(n_copies)::BIGINT AS n_rows, sum(n_copies - 1)::BIGINT AS exact_repeats
    FROM {dedup_exact_rows}
    GROUP BY ALL
), by_time AS (
    SELECT station_id, date_time, count(*) AS n, count(DISTINCT traffic_volume) AS n_volumes
    FROM readings
    WHERE date_time IS NOT NULL
    GROUP BY ALL
)
SELECT
    station_id, n_rows, exact_repeats,
    coalesce(sum(n - 1), 0)::BIGINT AS time_repeats,
    count(*) FILTER (n > 1) AS repeated_times,
    count(*) FILTER (n_volumes > 1) AS conflicting_times
FROM by_row LEFT JOIN by_time USING (station_id)
GROUP BY ALL
