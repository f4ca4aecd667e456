WITH cells AS (
    SELECT
        unnest(['temp', 'rain_1h', 'snow_1h', 'clouds_all', 'traffic_volume', 'is_holiday']) AS column_name,
        unnest([temp, rain_1h, snow_1h, clouds_all, traffic_volume, is_holiday]::DOUBLE[]) AS number,
        true AS is_numeric
    FROM {clean_readings}
    UNION ALL BY NAME
    SELECT
        unnest(['date_time', 'weather_main', 'weather_description']) AS column_name,
        unnest([date_time::VARCHAR, weather_main, weather_description]) AS text,
        unnest([date_time]) AS time
    FROM {clean_readings}
)
SELECT
    column_name,
    count(*) AS n_rows,
    count(*) - count(number) - count(text) AS n_null,
    100 * n_null / n_rows AS null_pct,
    count(DISTINCT number) + count(DISTINCT text) AS n_distinct,
    CASE WHEN is_numeric THEN count(*) FILTER (number = 0) END AS n_zero,
    avg(number) AS mean,
    stddev_samp(number) AS std,
    min(number) AS min_value,
    quantile_cont(number, 0.25) AS q25,
    quantile_cont(number, 0.5) AS q50,
    quantile_cont(number, 0.75) AS q75,
    max(number) AS max_value,
    min(time) AS first_time,
    max(time) AS last_time
FROM cells
GROUP BY column_name, is_numeric
