-- One row per kept reading and history feature, before filling.
SELECT
    station_id, date_time, hour(date_time)::INT AS hour, if(year(date_time) < 2018, 'train', 'test') AS split,
    unnest(['traffic_lag_1h', 'traffic_lag_24h', 'traffic_lag_168h', 'traffic_roll_mean_3h', 'traffic_roll_mean_24h'])
        AS feature,
    unnest([traffic_lag_1h, traffic_lag_24h, traffic_lag_168h, traffic_roll_mean_3h, traffic_roll_mean_24h]) AS value
FROM {gap_aware_history}
