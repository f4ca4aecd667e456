SELECT
    station_id, is_rush_hour, band_no, band,
    count(*) AS n_hours,
    count(*) / sum(count(*)) OVER (PARTITION BY station_id, is_rush_hour) AS share
FROM {full_hours} JOIN {bands} ON traffic_volume >= band_from AND traffic_volume < band_to
GROUP BY station_id, is_rush_hour, band_no, band
