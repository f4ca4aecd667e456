WITH checked AS (
    SELECT
        request_id,
        concat_ws(
            ',',
            if(target_date >= DATE '2012-10-02', NULL, 'target_date'),
            if(target_hour BETWEEN 0 AND 23, NULL, 'target_hour'),
            if(is_holiday IS NOT NULL, NULL, 'is_holiday'),
            if(category IS NOT NULL, NULL, 'weather_label'),
            if(temp_c BETWEEN -40 AND 50, NULL, 'temp_c'),
            if(rain_1h BETWEEN 0 AND 43.8, NULL, 'rain_1h'),
            if(snow_1h BETWEEN 0 AND 10, NULL, 'snow_1h'),
            if(clouds_all BETWEEN 0 AND 100, NULL, 'clouds_all'),
            if(lag_1h BETWEEN 0 AND 7300, NULL, 'lag_1h'),
            if(lag_24h BETWEEN 0 AND 7300, NULL, 'lag_24h'),
            if(lag_168h BETWEEN 0 AND 7300, NULL, 'lag_168h'),
            if(roll_3h BETWEEN 0 AND 7300, NULL, 'roll_3h'),
            if(roll_24h BETWEEN 0 AND 7300, NULL, 'roll_24h')
        ) AS failed
    FROM forecast_requests LEFT JOIN form_options ON form_field = 'weather_main' AND option_label = weather_label
)
SELECT request_id, count(*) AS n_copies, failed = '' AS is_valid, nullif(failed, '') AS failed_fields
FROM checked
GROUP BY ALL
