SELECT typical.*, band
FROM (
    SELECT
        station_id, day_of_week, hour,
        count(*) AS n_hours, avg(traffic_volume) AS mean_volume, median(traffic_volume::DOUBLE) AS median_volume
    FROM {full_hours}
    WHERE year < 2018
    GROUP BY ALL
) AS typical
JOIN {bands} ON median_volume >= band_from AND median_volume < band_to
