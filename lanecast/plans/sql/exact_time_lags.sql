SELECT
    later.station_id, later.date_time, later.traffic_volume,
    max(earlier.traffic_volume::DOUBLE) FILTER (back = 1) AS traffic_lag_1h,
    max(earlier.traffic_volume::DOUBLE) FILTER (back = 24) AS traffic_lag_24h,
    max(earlier.traffic_volume::DOUBLE) FILTER (back = 168) AS traffic_lag_168h
FROM (SELECT *, unnest([1, 24, 168]) AS back FROM {dedup_by_severity}) AS later
LEFT JOIN {dedup_by_severity} AS earlier
    ON earlier.station_id = later.station_id AND earlier.date_time = later.date_time - to_hours(back)
GROUP BY ALL
