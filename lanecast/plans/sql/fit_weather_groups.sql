WITH counts AS (
    SELECT weather_main, count(*) FILTER (year(date_time) < 2018) AS n_train
    FROM {dedup_by_severity}
    WHERE weather_main IS NOT NULL
    GROUP BY ALL
), grouped AS (
    SELECT
        *,
        if(n_train = 0 OR n_train < 0.002 * sum(n_train) OVER ()::BIGINT, 'other', weather_main) AS weather_group,
        'wm_' || nullif(weather_group, 'clear') AS wm_feature
    FROM counts
)
SELECT
    *,
    CASE WHEN wm_feature IS NOT NULL THEN dense_rank() OVER (ORDER BY wm_feature NULLS LAST) END::INT AS wm_position
FROM grouped
