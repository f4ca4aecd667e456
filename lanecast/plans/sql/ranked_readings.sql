-- The readings that have a time, with normalised labels and their severity.
SELECT normalised.*, coalesce(severity, 11) AS severity
FROM (
    SELECT * REPLACE (
        nullif(lower(regexp_replace(weather_main, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), '')
            AS weather_main,
        nullif(lower(regexp_replace(weather_description, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), '')
            AS weather_description
    )
    FROM {marked_readings}
    WHERE date_time IS NOT NULL
) AS normalised
LEFT JOIN {severities} USING (weather_main)
