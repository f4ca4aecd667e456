WITH volumes AS (
    SELECT station_id, traffic_volume::DOUBLE AS volume FROM readings WHERE traffic_volume IS NOT NULL
), boxes AS (
    SELECT
        station_id, count(*) AS n_values,
        quantile_cont(volume, 0.25) AS q25, quantile_cont(volume, 0.5) AS q50, quantile_cont(volume, 0.75) AS q75,
        q25 - 1.5 * (q75 - q25) AS low_fence, q75 + 1.5 * (q75 - q25) AS high_fence
    FROM volumes
    GROUP BY station_id
)
SELECT
    station_id, n_values, q25, q50, q75,
    least(min(volume) FILTER (volume >= low_fence), q25) AS whisker_low,
    greatest(max(volume) FILTER (volume <= high_fence), q75) AS whisker_high,
    count(*) FILTER (volume < low_fence) AS n_low,
    count(*) FILTER (volume > high_fence) AS n_high
FROM volumes JOIN boxes USING (station_id)
GROUP BY station_id, n_values, q25, q50, q75
