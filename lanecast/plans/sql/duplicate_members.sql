SELECT
    ingest_seq, station_id, date_time,
    count(*) OVER (PARTITION BY station_id, date_time) AS group_size,
    row_number() OVER (PARTITION BY station_id, date_time ORDER BY ingest_seq) AS member_no,
    weather_main, weather_description, traffic_volume
FROM readings
WHERE date_time IS NOT NULL
QUALIFY group_size > 1
