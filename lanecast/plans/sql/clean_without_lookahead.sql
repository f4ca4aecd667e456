SELECT
    station_id, date_time,
    CASE
        WHEN year(date_time) < 2018 AND year(later.date_time) >= 2018 THEN coalesce(valid_temp, earlier.valid_temp)
        ELSE temp_by_position
    END AS temp,
    CASE WHEN rain_1h > cap THEN cap ELSE rain_1h END AS rain_1h,
    snow_1h, clouds_all, weather_main, weather_description, traffic_volume,
    (holiday IS NOT NULL)::INT AS is_holiday
FROM (SELECT *, (SELECT cap FROM {fit_rain_cap} WHERE fit_on = 'train') AS cap FROM {repaired_readings})
