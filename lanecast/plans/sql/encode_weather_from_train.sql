WITH kinds AS (
    SELECT DISTINCT weather_group, dense_rank() OVER (ORDER BY weather_group)::INT AS wm_position
    FROM {grouped_labels}
    WHERE is_train AND weather_group IS NOT NULL
), descriptions AS (
    SELECT DISTINCT weather_description, dense_rank() OVER (ORDER BY weather_description)::INT AS wd_position
    FROM {grouped_labels}
    WHERE is_train AND weather_description IS NOT NULL
)
SELECT
    station_id, date_time, weather_group, wm_position, wd_position,
    (weather_group IS NOT NULL AND wm_position IS NULL)
        OR (weather_description IS NOT NULL AND wd_position IS NULL) AS has_unseen
FROM {grouped_labels} LEFT JOIN kinds USING (weather_group) LEFT JOIN descriptions USING (weather_description)
