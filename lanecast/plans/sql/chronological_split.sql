SELECT
    station_id, date_time,
    CASE
        WHEN year(date_time) >= 2018 THEN 'test'
        WHEN row_number() OVER (ORDER BY date_time, station_id)
            <= 0.8 * (SELECT count(*) FROM {dedup_by_severity} WHERE year(date_time) < 2018) THEN 'inner_train'
        ELSE 'validation'
    END AS fold
FROM {dedup_by_severity}
