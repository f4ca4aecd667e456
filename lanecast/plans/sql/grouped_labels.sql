-- The labels of the cleaned rows, with the rare kinds grouped.
SELECT
    station_id, date_time, year(date_time) < 2018 AS is_train,
    if(weather_main IN ('smoke', 'squall'), 'other', weather_main) AS weather_group,
    weather_description
FROM {dedup_by_severity}
