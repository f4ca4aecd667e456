SELECT combination, count(*) AS n_times, count(DISTINCT station_id) AS n_stations, sum(n)::BIGINT AS n_rows
FROM (
    SELECT station_id, string_agg(DISTINCT weather_main, ' + ' ORDER BY weather_main) AS combination, count(*) AS n
    FROM {ranked_readings}
    WHERE weather_main IS NOT NULL
    GROUP BY station_id, date_time
    HAVING count(DISTINCT weather_main) > 1
)
GROUP BY ALL
