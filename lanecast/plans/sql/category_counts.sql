SELECT
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, raw_value NULLS FIRST) AS value_rank,
    raw_value,
    count(*) AS n_rows,
    count(*) / (SELECT count(*) FROM readings) AS share
FROM (
    SELECT
        unnest(['holiday', 'weather_main', 'weather_description']) AS column_name,
        unnest([holiday, weather_main, weather_description]) AS raw_value
    FROM {marked_readings}
)
GROUP BY column_name, raw_value
