SELECT DISTINCT
    request_id, days.*,
    temp_c + 273.15 AS temp, least(rain_1h, 43.78) AS rain_1h, snow_1h, clouds_all,
    (kind.category = 'clear')::INT AS wm_clear,
    (kind.category = 'clouds')::INT AS wm_clouds,
    (kind.category = 'drizzle')::INT AS wm_drizzle,
    (kind.category = 'fog')::INT AS wm_fog,
    (kind.category = 'haze')::INT AS wm_haze,
    (kind.category = 'mist')::INT AS wm_mist,
    (kind.category = 'other')::INT AS wm_other,
    (kind.category = 'rain')::INT AS wm_rain,
    (kind.category = 'snow')::INT AS wm_snow,
    (kind.category = 'thunderstorm')::INT AS wm_thunderstorm,
    'wd_' || description.category AS wd_feature,
    is_holiday::INT AS is_holiday,
    lag_1h::DOUBLE AS traffic_lag_1h,
    lag_24h::DOUBLE AS traffic_lag_24h,
    lag_168h::DOUBLE AS traffic_lag_168h,
    roll_3h::DOUBLE AS traffic_roll_mean_3h,
    roll_24h::DOUBLE AS traffic_roll_mean_24h
FROM forecast_requests
JOIN {validate_requests} USING (request_id)
JOIN {calendar} AS days ON date_time = target_date + to_hours(target_hour)
JOIN form_options AS kind ON kind.option_label = weather_label
LEFT JOIN form_options AS description
    ON description.form_field = 'weather_description' AND description.option_label = weather_desc
WHERE is_valid
