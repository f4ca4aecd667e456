WITH normalised AS (
    SELECT * REPLACE (
        nullif(lower(regexp_replace(weather_main, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), '')
            AS weather_main,
        nullif(lower(regexp_replace(weather_description, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), '')
            AS weather_description
    )
    FROM {ingest_csv_feed}
), candidates AS (
    SELECT * FROM {dedup_by_severity}
    UNION ALL BY NAME
    SELECT normalised.*, coalesce(severity, 11) AS severity FROM normalised LEFT JOIN {severities} USING (weather_main)
)
SELECT
    station_id, date_time, holiday, temp, rain_1h, snow_1h, clouds_all, weather_main, weather_description,
    traffic_volume, line_id,
    CASE
        WHEN line_id IS NULL THEN 'keep'
        WHEN count(ingest_seq) OVER (PARTITION BY station_id, date_time) > 0 THEN 'update'
        ELSE 'insert'
    END AS merge_action
FROM candidates
QUALIFY row_number() OVER (PARTITION BY station_id, date_time ORDER BY severity, line_id NULLS FIRST) = 1
