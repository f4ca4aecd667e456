WITH groups(group_no, feature_group, features) AS (
    SELECT 1, 'calendar', [
        'hour', 'day_of_week', 'month', 'year', 'hour_sin', 'hour_cos', 'dow_sin', 'dow_cos', 'month_sin', 'month_cos',
        'is_weekend', 'is_rush_hour'
    ]
    UNION ALL SELECT 2, 'weather', ['temp', 'rain_1h', 'snow_1h', 'clouds_all']
    UNION ALL SELECT 3, 'kind', list_sort(list_distinct(list(wm_feature))) FROM {build_feature_sets}
    UNION ALL SELECT 4, 'description', list_sort(list_distinct(list(wd_feature))) FROM {build_feature_sets}
    UNION ALL SELECT 5, 'holiday', ['is_holiday']
    UNION ALL SELECT 6, 'history', [
        'traffic_lag_1h', 'traffic_lag_24h', 'traffic_lag_168h', 'traffic_roll_mean_3h', 'traffic_roll_mean_24h'
    ]
), entries AS (
    SELECT *, unnest(features) AS feature, unnest(range(len(features))) AS place
    FROM (SELECT *, unnest(['linear', 'tree']) AS feature_set FROM groups)
)
SELECT
    feature_set,
    row_number() OVER (PARTITION BY feature_set ORDER BY group_no, place)::INT AS feature_no,
    feature, feature_group
FROM entries
WHERE feature_set = 'tree' OR feature_group <> 'description'
