SELECT
    split, feature,
    count(*) AS n_rows,
    count(*) - count(value) AS n_missing,
    100 * n_missing / n_rows AS missing_pct,
    count(fill_value) FILTER (value IS NULL) AS n_filled,
    n_missing - n_filled AS n_left,
    n_left = 0 AS resolved
FROM {history_values} LEFT JOIN {fit_hour_medians} USING (station_id, hour, feature)
GROUP BY split, feature
