WITH cells AS (
    SELECT
        unnest([
            'temp', 'rain_1h', 'snow_1h', 'clouds_all', 'traffic_volume',
            'holiday', 'weather_main', 'weather_description', 'date_time'
        ]) AS column_name,
        unnest([true, true, true, true, true]) AS is_numeric,
        unnest([temp, rain_1h, snow_1h, clouds_all, traffic_volume]::DOUBLE[]) AS number,
        unnest([NULL, NULL, NULL, NULL, NULL, holiday, weather_main, weather_description, date_time::VARCHAR]) AS text,
        date_time
    FROM {marked_readings}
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
    min(date_time) FILTER (column_name = 'date_time') AS first_time,
    max(date_time) FILTER (column_name = 'date_time') AS last_time
FROM cells
GROUP BY column_name, is_numeric
