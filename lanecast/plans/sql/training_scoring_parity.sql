-- The form can change only three things: it caps rain, rounds history, and drops labels that it doesn't offer.
WITH test AS (
    SELECT * FROM {complete_rows} WHERE split = 'test'
), differences AS (
    SELECT 'rain_1h' AS feature, greatest(rain_1h - 43.78, 0) AS difference FROM test
    UNION ALL
    SELECT feature, abs(value - round(value))
    FROM (UNPIVOT test ON COLUMNS('traffic_(lag|roll)') INTO NAME feature VALUE value)
    UNION ALL
    SELECT feature, 1
    FROM (SELECT unnest([wm_feature, wd_feature]) AS feature FROM test)
    WHERE feature NOT IN (SELECT if(form_field = 'weather_main', 'wm_', 'wd_') || category FROM form_options)
)
SELECT
    feature,
    (SELECT count(*) FROM test) AS n_rows,
    count(*) FILTER (difference > 0.000001) AS n_differ,
    round(coalesce(max(difference), 0), 6) AS max_difference
FROM {feature_list} LEFT JOIN differences USING (feature)
WHERE feature_set = 'tree'
GROUP BY feature
