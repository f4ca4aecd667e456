WITH caps AS (
    SELECT 'all' AS fit_on, count(*) AS n_positive, quantile_cont(rain_1h, 0.999) AS cap
    FROM {dedup_by_severity}
    WHERE rain_1h > 0
    UNION ALL
    SELECT 'train', count(*), quantile_cont(rain_1h, 0.999)
    FROM {dedup_by_severity}
    WHERE rain_1h > 0 AND year(date_time) < 2018
)
SELECT
    *,
    (SELECT count(*) FROM {dedup_by_severity} WHERE rain_1h > cap) AS n_capped,
    (SELECT max(rain_1h) FROM {dedup_by_severity}) AS max_before,
    (SELECT max(CASE WHEN rain_1h > cap THEN cap ELSE rain_1h END) FROM {dedup_by_severity}) AS max_after
FROM caps
