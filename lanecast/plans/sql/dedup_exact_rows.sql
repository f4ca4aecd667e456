SELECT
    min(ingest_seq) AS ingest_seq, station_id, holiday, temp, rain_1h, snow_1h, clouds_all, weather_main,
    weather_description, date_time, traffic_volume, count(*) AS n_copies
FROM {marked_readings}
GROUP BY ALL
