WITH asked AS (
    SELECT DISTINCT *, target_date + to_hours(target_hour) AS date_time
    FROM forecast_requests
    WHERE station_id IS NOT NULL AND target_date IS NOT NULL AND target_hour BETWEEN 0 AND 23
), recorded AS (
    SELECT
        request_id,
        avg(traffic_volume) FILTER (back = 1) AS recorded_lag_1h,
        avg(traffic_volume) FILTER (back = 24) AS recorded_lag_24h,
        avg(traffic_volume) FILTER (back = 168) AS recorded_lag_168h,
        CASE WHEN count(traffic_volume) FILTER (back <= 3) = 3
            THEN avg(traffic_volume) FILTER (back <= 3) END AS recorded_roll_3h,
        CASE WHEN count(traffic_volume) FILTER (back <= 24) = 24
            THEN avg(traffic_volume) FILTER (back <= 24) END AS recorded_roll_24h
    FROM (SELECT *, unnest(range(1, 25) || [168]) AS back FROM asked) AS steps
    LEFT JOIN {dedup_by_severity} AS kept
        ON kept.station_id = steps.station_id AND kept.date_time = steps.date_time - to_hours(back)
    GROUP BY request_id
)
SELECT
    request_id, station_id, date_time, recorded.* EXCLUDE (request_id),
    len([
        difference FOR difference IN [
            lag_1h - recorded_lag_1h, lag_24h - recorded_lag_24h, lag_168h - recorded_lag_168h,
            roll_3h - recorded_roll_3h, roll_24h - recorded_roll_24h
        ] IF abs(difference) > 50
    ])::INT AS n_mismatches
FROM asked JOIN recorded USING (request_id)
