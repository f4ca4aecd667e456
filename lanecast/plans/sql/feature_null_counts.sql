WITH nulls AS (
    SELECT
        split,
        9 - list_count([
            temp, rain_1h, snow_1h, clouds_all,
            traffic_lag_1h, traffic_lag_24h, traffic_lag_168h, traffic_roll_mean_3h, traffic_roll_mean_24h
        ]) AS n_null,
        unnest(['linear', 'tree']) AS feature_set
    FROM {build_feature_sets}
), sizes AS (
    SELECT feature_set, count(*)::INT AS n_features FROM {feature_list} GROUP BY ALL
)
SELECT
    split, feature_set, n_features,
    count(*) AS n_rows, count(*) FILTER (n_null > 0) AS n_rows_with_null, sum(n_null)::BIGINT AS n_null_values
FROM nulls JOIN sizes USING (feature_set)
GROUP BY ALL
