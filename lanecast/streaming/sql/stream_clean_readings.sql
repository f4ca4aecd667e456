SELECT
    station_id, date_time, temp_by_position AS temp,
    CASE WHEN rain_1h > 43.78 THEN 43.78 ELSE rain_1h END AS rain_1h,
    snow_1h, clouds_all, weather_main, weather_description, traffic_volume,
    (holiday IS NOT NULL)::INT AS is_holiday, ingest_seq, n_reports
FROM {repaired_readings}
