WITH holidays AS (
    SELECT station_id, date_time::DATE AS day, arg_min(holiday, ingest_seq) AS holiday_name
    FROM {marked_readings}
    WHERE holiday IS NOT NULL
    GROUP BY ALL
)
SELECT station_id, date_time, holiday_name, is_holiday, traffic_volume
FROM (SELECT *, date_time::DATE AS day FROM {clean_readings}) JOIN holidays USING (station_id, day)
