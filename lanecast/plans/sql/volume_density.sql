WITH points AS (
    SELECT
        unnest(range(1, 201))::INT AS point_no,
        min(traffic_volume)::DOUBLE AS lo,
        max(traffic_volume)::DOUBLE AS hi,
        stddev_samp(traffic_volume) * pow(count(traffic_volume), -0.2) AS bandwidth
    FROM readings
    HAVING lo < hi
), grid AS (
    SELECT point_no, lo + (point_no - 1) * (hi - lo) / 199 AS volume, bandwidth FROM points
)
SELECT
    point_no, volume,
    round(
        (SELECT avg(exp(-pow((volume - traffic_volume) / bandwidth, 2) / 2)) FROM readings)
            / (bandwidth * sqrt(2 * pi())),
        12
    ) AS density,
    bandwidth
FROM grid
