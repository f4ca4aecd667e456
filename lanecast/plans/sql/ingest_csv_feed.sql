SELECT
    line_id, station_id,
    fields[1] AS holiday,
    try_cast(fields[2] AS DOUBLE) AS temp,
    try_cast(fields[3] AS DOUBLE) AS rain_1h,
    try_cast(fields[4] AS DOUBLE) AS snow_1h,
    try_cast(fields[5] AS INT) AS clouds_all,
    fields[6] AS weather_main,
    fields[7] AS weather_description,
    try_cast(fields[8] AS TIMESTAMP) AS date_time,
    try_cast(fields[9] AS BIGINT) AS traffic_volume,
    received_at
FROM {parsed_lines}
WHERE verdict = 'accepted'
