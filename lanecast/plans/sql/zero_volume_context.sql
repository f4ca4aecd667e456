WITH placed AS (
    SELECT
        ingest_seq, station_id,
        row_number() OVER (PARTITION BY station_id ORDER BY date_time, ingest_seq) - 1 AS row_position,
        date_time, traffic_volume, weather_main
    FROM readings
    WHERE date_time IS NOT NULL
)
SELECT shown.*, min(abs(shown.row_position - zero.row_position))::INT AS zero_distance
FROM placed AS shown JOIN placed AS zero USING (station_id)
WHERE zero.traffic_volume = 0 AND abs(shown.row_position - zero.row_position) <= 6
GROUP BY ALL
