SELECT
    station_id, date_time, ingest_seq, holiday, temp, rain_1h, snow_1h, clouds_all, weather_main,
    weather_description, traffic_volume, severity,
    count(*) OVER (PARTITION BY station_id, date_time) AS n_reports
FROM {ranked_readings}
QUALIFY row_number() OVER (PARTITION BY station_id, date_time ORDER BY severity, ingest_seq) = 1
