WITH failures AS (
    SELECT
        count(*) AS n_rows,
        count(*) - count(DISTINCT (station_id, date_time)) AS repeated_key,
        count(*) FILTER (date_time <> date_trunc('hour', date_time)) AS off_hour,
        count(*) - count(temp) AS null_temp,
        count(*) - count(rain_1h) AS null_rain_1h,
        count(*) - count(snow_1h) AS null_snow_1h,
        count(*) - count(clouds_all) AS null_clouds_all,
        count(*) - count(weather_main) AS null_weather_main,
        count(*) - count(weather_description) AS null_weather_description,
        count(*) - count(traffic_volume) AS null_traffic_volume,
        count(*) FILTER (temp NOT BETWEEN 233.15 AND 323.15) AS range_temp,
        count(*) FILTER (rain_1h NOT BETWEEN 0 AND 43.8) AS range_rain_1h,
        count(*) FILTER (snow_1h NOT BETWEEN 0 AND 10) AS range_snow_1h,
        count(*) FILTER (clouds_all NOT BETWEEN 0 AND 100) AS range_clouds_all,
        count(*) FILTER (traffic_volume NOT BETWEEN 0 AND 7300) AS range_traffic_volume
    FROM {clean_readings}
)
SELECT check_name, n_rows, n_failed, n_failed = 0 AS passed
FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME check_name VALUE n_failed)
