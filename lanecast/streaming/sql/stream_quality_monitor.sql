SELECT
    station_id,
    coalesce(date_time, received_at)::DATE AS report_day,
    count(*) AS n_rows,
    count(*) - count(date_time) AS n_no_time,
    count(*) FILTER (coalesce(temp, 0) = 0) AS n_temp_dropouts,
    count(*) FILTER (rain_1h > 43.78) AS n_rain_spikes,
    count(*) FILTER (traffic_volume = 0) AS n_zero_volume,
    count(*) - count(traffic_volume) AS n_null_volume,
    count(*) FILTER (received_at > date_time + INTERVAL 24 HOUR) AS n_late
FROM {marked_readings}
GROUP BY ALL
